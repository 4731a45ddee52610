"""Text analysis used for search: tokens, stop words and stems.

Tokenising and stop-word filtering are JVM expressions.  The two stemmers are
Python, applied through Arrow-batched pandas UDFs that stem each distinct
token of a batch once, so a column is never processed row by row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.functions.porter import porter_stem
from filmstack.functions.russian import russian_stem

# A token is a maximal run of letters, marks and digits, optionally joined by
# an apostrophe, a right single quotation mark or a full stop.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’.][\p{L}\p{M}\p{N}]+)*"

# The 33 English stop words of the search analyzer.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# The Russian stop list published with the Snowball Russian stemmer, in its
# published order.
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы "
    "за бы по только ее мне было вот от меня еще нет о из ему теперь когда "
    "даже ну вдруг ли если уже или ни быть был него до вас нибудь опять уж "
    "вам сказал ведь там потом себя ничего ей может они тут где есть надо "
    "ней для мы тебя их чем была сам чтоб без будто человек чего раз тоже "
    "себе под жизнь будет ж тогда кто этот говорил того потому этого какой "
    "совсем ним здесь этом один почти мой тем чтобы нее кажется сейчас были "
    "куда зачем сказать всех никогда сегодня можно при наконец два об "
    "другой хоть после над больше тот через эти нас про всего них какая "
    "много разве сказала три эту моя впрочем хорошо свою этой перед иногда "
    "лучше чуть том нельзя такой им более всегда конечно всю между"
).split()

_ENGLISH_STOP = frozenset(ENGLISH_STOP_WORDS)
_RUSSIAN_STOP = frozenset(RUSSIAN_STOP_WORDS)
_POSSESSIVE_ENDINGS = ("'s", "’s")


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` in order; [] for NULL text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def without_stop_words(tokens_col: Column, words) -> Column:
    """Drop the given stop words from a token array, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens_col, lambda t: ~F.array_contains(stop, t))


def strip_possessive(token: Column) -> Column:
    """Remove one trailing 's or ’s."""
    return F.regexp_replace(token, r"['’]s$", "")


def strip_possessive_word(word: str) -> str:
    if word.endswith(_POSSESSIVE_ENDINGS):
        return word[:-2]
    return word


def analyze_token(token: str) -> str | None:
    """The search chain after English stop words: Porter stem, possessive
    strip, Russian stop words, Russian stem.  None means the token is dropped.
    """
    term = strip_possessive_word(porter_stem(token))
    if term in _RUSSIAN_STOP:
        return None
    return russian_stem(term)


def analyze_word_tokens(words) -> list[str]:
    """The whole chain on a list of tokens (English stop words included)."""
    out = []
    for w in words:
        if w in _ENGLISH_STOP:
            continue
        term = analyze_token(w)
        if term is not None:
            out.append(term)
    return out


def _map_distinct(series: pd.Series, fn) -> pd.Series:
    uniques = pd.unique(series.dropna())
    lookup = {u: fn(u) for u in uniques}
    return series.map(lookup)


@F.pandas_udf(T.StringType())
def porter_stem_udf(token: pd.Series) -> pd.Series:
    """Porter stem of each token."""
    return _map_distinct(token, porter_stem)


@F.pandas_udf(T.StringType())
def russian_stem_udf(token: pd.Series) -> pd.Series:
    """Snowball Russian stem of each token."""
    return _map_distinct(token, russian_stem)


@F.pandas_udf(T.StringType())
def analyze_token_udf(token: pd.Series) -> pd.Series:
    """Porter, possessive, Russian stop and Russian stem of each token (after
    English stop words); NULL when the token is dropped."""
    return _map_distinct(token, analyze_token)


@F.pandas_udf(T.ArrayType(T.StringType()))
def analyze_tokens_udf(token_lists: pd.Series) -> pd.Series:
    """Porter, possessive, Russian stop and Russian stem over token arrays
    whose English stop words are already removed.  Each distinct token of the
    batch is analysed once.
    """
    lookup: dict[str, str | None] = {}
    out = []
    for words in token_lists:
        if words is None:
            out.append([])
            continue
        terms = []
        for w in words:
            if w not in lookup:
                lookup[w] = analyze_token(w)
            term = lookup[w]
            if term is not None:
                terms.append(term)
        out.append(terms)
    return pd.Series(out)


def analyzed_terms(text: Column) -> Column:
    """Full search chain on a text column: an array of terms in order."""
    return analyze_tokens_udf(without_stop_words(tokens(text), ENGLISH_STOP_WORDS))
