"""Corpus operators on small made-up tables, against the libraries or plain
Python."""

import base64
import hashlib
import random
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from filmstack.llm import (
    benchmark_leaks,
    byte_pairs,
    common,
    fertility,
    masked_lm,
    repeats,
    sharding,
    site_lines,
    token_files,
    token_totals,
)
from filmstack.session import work_area

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, quality string"


def prose(seed: int, words: int) -> str:
    """Made-up words for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ren", "tu", "sho", "é"], k=pick.randint(1, 4))) for _ in range(words))


TEXTS = {
    1: prose(1, 300),
    2: prose(1, 300),
    3: prose(2, 80) + " " + prose(1, 300),
    4: "",
    5: None,
    6: "one",
    7: "a b",
    8: prose(3, 9000),
    9: "x" * 1500,
    10: prose(1, 298) + " other end",
    11: "Tabs\tand  double spaces \n\n new lines 's don't 12345 日本語 😀 é́",
    12: "### $$$ %%% " * 60,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "taken", "taken") for i, t in TEXTS.items()]
    rows += [rows[0], (None, TEXTS[3], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_follow_weights_and_growth(spark, docs, empty):
    keys = spark.range(8000).selectExpr("id AS doc_id", "'t' AS text")
    rows = sharding.place_documents(keys, sharding.EIGHT_SHARDS).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) and 850 < len(v) < 1150 for v in slots.values())
    grown = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in grown} == {8} and 700 < len(grown) < 1080

    # More weight in one rack moves keys only into its region, or within it.
    heavier = tuple(
        sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in sharding.EIGHT_SHARDS
    )
    moved = keys.select(
        sharding.shard_of(keys.doc_id, sharding.EIGHT_SHARDS).alias("a"), sharding.shard_of(keys.doc_id, heavier).alias("b")
    ).where("a != b").collect()
    assert moved and all(r.b < 4 for r in moved)

    placed = sharding.place_documents(docs, sharding.EIGHT_SHARDS).collect()
    assert len(placed) == len(TEXTS) + 2
    for r in placed:
        if r.doc_id:
            body = (TEXTS[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(body) + 1, zlib.crc32(body))
    assert sharding.place_documents(empty, sharding.EIGHT_SHARDS).count() == 0


def test_token_files_hold_the_library_ids(spark, docs, empty):
    model = token_files.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(model)
    library.encode_special_tokens = True
    folder = work_area(spark, "test-token-files")
    manifest = token_files.write_token_files(docs, folder, model)
    rows = token_files.read_token_files(manifest, folder, docs.schema["doc_id"]).orderBy("start").collect()
    assert [r.doc_id or 0 for r in rows] == sorted([0, 1, *TEXTS])
    at = 0
    for r in rows:
        text = TEXTS[r.doc_id or 3] or ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    folder = work_area(spark, "test-token-files")
    manifest = token_files.write_token_files(empty, folder, model)
    assert token_files.read_token_files(manifest, folder, docs.schema["doc_id"]).count() == 0


def test_byte_pairs_equal_the_library(docs, empty):
    file = token_files.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.encode_documents(docs, file)
    assert coded.columns == [*docs.columns, "tokens_"]
    for r in coded.where("doc_id IS NOT NULL").collect():
        text = TEXTS[r.doc_id] or ""
        assert r.tokens_.ids == library.encode_ordinary(text)
        assert r.tokens_.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.encode_documents(empty, file).count() == 0

    coder, pick = byte_pairs.byte_pairs(file), random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices("ab cdeth\n\t'sre 129.,éü日本😀", k=pick.randint(0, 50)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_quality_rules(spark, docs, empty):
    model = token_files.tokenizer_file("piece_bpe_32k.model")
    rated = fertility.rate_documents(docs, model)
    assert rated.columns == [*docs.columns, "quality_"]
    found = {r.doc_id: r.quality_ for r in rated.collect()}
    assert found[5].n_words == 0 and found[5].base_failed and not found[5].kept
    assert found[12].n_words == found[12].n_repeat_words == 180 and not found[12].kept
    assert found[12].n_symbols == 540
    good = fertility.keep_good(docs, model)
    assert good.columns == docs.columns and good.count() == rated.where("quality_.kept").count()
    assert fertility.keep_good(empty, model).count() == 0

    clean = [(i, prose(100 + i, 200), "en") for i in range(60)]
    junk = [(100, " ".join(f"{w}#%{i}$" for i, w in enumerate(prose(7, 200).split())), "en")]
    kept = fertility.keep_good(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string"), model)
    assert {r.doc_id for r in kept.collect()} == set(range(60))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_runs", [repeats.MOST_RUNS, 1])
def test_repeated_passages(docs, monkeypatch, keep_first, most_runs):
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    rows = sorted(((r.doc_id, (r.text or "").encode()) for r in docs.where("doc_id IS NOT NULL").distinct().collect()))
    found = repeats.remove_repeats(docs.where("doc_id IS NOT NULL").distinct(), 400, keep_first).collect()
    starts = Counter(data[i : i + 400] for _, data in rows for i in range(len(data) - 399))
    seen, want = set(), {}
    for key, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            passage = data[i : i + 400]
            if starts[passage] > 1 and not (keep_first and passage not in seen):
                gone[i : i + 400] = True
            seen.add(passage)
        want[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in found} == want


def test_repeated_rows_and_empty_tables(docs, empty):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, keep_first=False).collect()}
    assert found[1].n_removed == found[1].n_bytes == len(TEXTS[1].encode()) and found[1].n_spans == 1
    assert repeats.remove_repeats(empty).count() == 0


def test_site_lines(spark, empty):
    rows = [(i, "a.org" if i < 30 else None if i < 60 else "b.org", f"Menu \nbody {i}\n\nend", "x") for i in range(70)]
    rows += [(i, "c.org" if i < 72 else "d.org", f"Menu\nbody {i}", "x") for i in range(70, 75)]
    pages = spark.createDataFrame([*rows, (99, "a.org", None, "x"), (98, "a.org", "", "x")], "id int, site string, text string, lines_dropped string")
    found = {r.id: r for r in site_lines.drop_site_lines(pages, "site", max_ratio=0.5).collect()}
    assert found[3].text == "body 3\n" and found[3].lines_dropped_ == 2
    assert found[40].text == "body 40\n"
    assert found[65].text == "body 65\n"
    assert found[70].text == rows[70][2]  # all two or three pages of a site don't prove half
    assert found[99].text is None and found[98].text == ""
    assert site_lines.drop_site_lines(empty, "source").count() == 0
    large = spark.createDataFrame([(i, "e.org", f"body {i}\n{'Ad' if i < 6 else 'Quote' if i < 8 else i}") for i in range(200)], "id int, site string, text string")
    found = {r.id: r.text for r in site_lines.drop_site_lines(large, "site").collect()}
    assert found[5] == "body 5" and found[7] == "body 7\nQuote"  # an ad on 3% of the pages
    html = "<head><title>t</title></head><p>One &amp; <b>two</b></p><script>x</script><div>three</div>"
    page = spark.createDataFrame([(html, "https://user@Site.org:80/a")], "h string, u string")
    assert tuple(page.select(site_lines.page_text(page.h), site_lines.host(page.u)).first()) == ("One & two\nthree", "site.org")


@pytest.mark.parametrize("size", [20, 200, 2000])
def test_share_of_the_site_decides(spark, size):
    """Made-up sites where line n stands on every n-th page."""
    steps = (1, 2, 5, 10, 20, 50, 90, 110, 500)
    pages = [(i, "site", "\n".join([f"every {n}" for n in steps if i % n == 0] + [f"own {i}"]), "taken") for i in range(size)]
    held = Counter(line for _, _, text, _ in pages for line in text.split("\n"))

    def repeated(line: str) -> bool:
        """Solves for the share whose upper range just reaches what was seen."""
        seen, low, high = held[line] / size, 0.0, held[line] / size
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if middle + 2.58 * (middle * (1 - middle) / size) ** 0.5 < seen else (low, middle)
        return held[line] > 1 and low > 0.01

    df = spark.createDataFrame(pages, "id int, site string, text string, _boilerplate string")
    found = {r.id: r.text for r in site_lines.drop_site_lines(df, "site").collect()}
    assert found == {i: "\n".join(x for x in text.split("\n") if not repeated(x)) for i, _, text, _ in pages}


def test_token_totals(spark, docs, empty):
    model = token_files.tokenizer_file("word_bpe_49k.json")
    counted = token_totals.count_tokens(docs, model, "v1")
    totals = token_totals.TokenTotals(spark, work_area(spark, "test-totals"))
    assert totals.commit("load", token_totals.inserts(counted))
    first = sorted(map(str, totals.totals().collect()))
    assert not totals.commit("load", token_totals.inserts(counted))
    assert sorted(map(str, totals.totals().collect())) == first
    # What a broken commit leaves behind: rows, but no entry in the log.
    spark.createDataFrame([("s", "en", "v1", 5, 5)], "source string, lang string, tokenizer string, documents long, tokens long").write.parquet(f"{totals.folder}/sums/batch=broken")
    assert sorted(map(str, totals.totals().collect())) == first
    again = token_totals.count_tokens(docs, model, "v2")
    totals.commit("retokenize", token_totals.revisions(counted, again))
    now = totals.totals().collect()
    assert {r.tokenizer for r in now} == {"v2"} and sum(r.documents for r in now) == len(TEXTS) + 2
    totals.commit("remove", token_totals.deletes(again))
    totals.commit("nothing", token_totals.inserts(token_totals.count_tokens(empty, model, "v2")))
    assert totals.totals().count() == 0


def test_token_totals_of_all_states(spark, docs, scratch):
    docs.select("doc_id", "text", "lang", "source").write.parquet(f"{scratch}/documents.parquet")
    found = token_totals.corpus_token_totals(spark, scratch).groupBy("after", "tokenizer").agg({"documents": "sum", "tokens": "sum"})
    found = {(r[0], r[1]): (r["sum(documents)"], r["sum(tokens)"]) for r in found.collect()}
    texts = [r.text or "" for r in docs.collect()]
    ranks = token_files.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coder = byte_pairs.BytePairs(ranks)
    words = token_files.WordIds(token_files.tokenizer_file("word_bpe_49k.json"))
    assert found["load", "word-bpe-49k"] == (len(texts), sum(len(words.text(t)) // words.width for t in texts))
    assert found["new tokenizer", "byte-bpe-multi-50k"] == (len(texts), sum(len(coder.encode(t)) // 4 for t in texts))
    assert found["drop copies", "byte-bpe-multi-50k"][1] < found["new tokenizer", "byte-bpe-multi-50k"][1] and len(found) == 3


def test_benchmark_leaks(spark, docs, empty):
    items = [(i, prose(500 + i, 30)) for i in range(20)] + [(20, None), (21, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    words = items[4][1].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 6 or i > 22)
    rows = [
        (1, f"{prose(31, 500)} {items[2][1].upper()} {prose(32, 40)}"),
        (2, f"{prose(33, 90)} {reworded} {prose(34, 90)}"),
        (3, prose(35, 2000)),
        (4, None),
    ]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 2), (2, 4)}
    assert benchmark_leaks.drop_leaks(docs, benchmark).count() == docs.count()
    assert benchmark_leaks.drop_leaks(docs, benchmark.where("item_id > 99")).count() == docs.count()
    assert benchmark_leaks.find_leaks(empty, benchmark).count() == 0


def test_clean_texts_stay_beside_leaks(spark):
    """Made-up documents that share a null or a repeated id with a leaking one."""
    benchmark = spark.createDataFrame([(i, prose(500 + i, 30)) for i in range(20)], "item_id int, text string")
    leak, clean = f"{prose(41, 90)} {prose(503, 30)}", [prose(42, 90), prose(43, 90), None]
    rows = [(key, text) for key in (None, 7) for text in (leak, *clean)]
    kept = benchmark_leaks.drop_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert Counter(map(tuple, kept)) == Counter((key, text) for key, text in rows if text != leak)


def test_short_benchmark_items(spark):
    """Items of three words and more are found word for word; made up for the test."""
    items = [(1, "Zebra crossing ahead"), (2, "yes"), (3, "red red red, red"), (4, "zebra crossing ahead"), (5, "crossing ahead of time")]
    rows = [(1, f"{prose(61, 80)} zebra (crossing) AHEAD. {prose(62, 9)}"), (2, "yes red red red"), (3, "zebra crossing\nahead of time"), (4, "zebras crossing ahead red red red red red")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 4), (3, 1), (3, 4), (3, 5), (4, 3)]


def test_common_words():
    assert benchmark_leaks.common_words([b"a", b"b", b"c", b"b"], [b"b", b"a", b"c", b"x", b"b"]) == 3


def test_masked_model_prefers_held_out_text(spark, docs, empty):
    """Trained on a made-up language with fixed word order."""
    def sentence(seed: int) -> str:
        pick = random.Random(seed)
        return " ".join(f"the {pick.choice(['red', 'old', 'big'])} {pick.choice(['cat', 'dog', 'cow'])} will {pick.choice(['run', 'eat'])} ." for _ in range(60))

    top, net = masked_lm.train(spark.createDataFrame([(sentence(i),) for i in range(600)], "text string").repartition(2))
    words = sentence(9999).split()
    shuffled = random.Random(1).sample(words, len(words))
    held_out, mixed = masked_lm._score([" ".join(words), " ".join(shuffled)], top, net)
    assert held_out["per_word"] > mixed["per_word"] + 0.2
    scored = {r.doc_id: r.score for r in masked_lm.score_documents(docs, top, net).collect()}
    assert scored[5].n_words == 0 and scored[5].per_word is None
    assert scored[8].n_words == 9000
    assert masked_lm.score_documents(empty, *masked_lm.train(empty)).count() == 0


def test_masked_model_scores_rare_words_apart(spark):
    """Junk with the endings of real words, made up for the test, scores lower than
    the real words, though both are too rare for tokens of their own."""
    pick = random.Random(2)
    frequent = [f"{a}{b}{c}" for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmnprstvwxyz" for _ in range(2)][:1900]
    rare = [f"{a}{b}ation" for a in ("not", "rel", "stag", "form", "vac", "loc") for b in "bcdfghjklmnpqrstvwxz"]
    texts = [" ".join([*pick.choices(frequent, k=200), *pick.choices(frequent[:400] * 5 + rare, k=30), f"once{i}more"]) for i in range(400)]
    texts += [f"{w} {pick.choice(frequent)}" for w in rare] + [" ".join(f"filler{i}{j}" for j in range(3) for _ in range(60)) for i in range(700)]
    words, net = masked_lm.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    assert not set(rare) & set(words.top)
    real, junk = masked_lm._score([" ".join(rare[:40]), " ".join(f"zqx{i}vvvation" for i in range(40))], words, net)
    assert real["per_word"] > junk["per_word"] + 1


def test_masked_model_gradient():
    """A small step raises the likelihood as much as the gradient says."""
    pick = np.random.default_rng(1)
    ids, at = masked_lm._joined([pick.integers(0, 50, 40), pick.integers(0, 50, 3), pick.integers(0, 50, 0)])
    assert len(at) == 43 and ids[at[0] - 1] == ids[at[-1] + 1] == masked_lm.TOKENS
    net = masked_lm.Network.start(np.ones(masked_lm.TOKENS))
    before = net.score(ids, at).sum()
    for _ in range(20):
        net.learn(ids, at, 0.05)
    assert net.score(ids, at).sum() > before + 1


def test_masked_model_learns_every_word(docs):
    words = masked_lm.vocabulary(docs)
    learn = partial(masked_lm._train, top=words.top, start=masked_lm.Network.start(words.counts).flat)
    seen = sum(r.seen for r in docs.select("text").mapInArrow(learn, "part long, seen double, net binary").collect())
    assert seen == sum(len((r.text or "").encode().split()) for r in docs.collect())


def test_long_lists_are_not_sent(spark):
    """Entries of lists fill the driver's memory as rows do."""
    pools = spark.createDataFrame([(1, ["a"] * 5), (2, ["b"])], "set_id long, pools array<string>")
    assert common.sendable(pools, 5, "pools") is pools
    assert common.sendable(pools, 6, "pools") is not pools
