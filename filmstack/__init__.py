"""filmstack: turns a normalised film catalogue into validated stored tables
and nested, search-ready documents with Spark, keeps them current in batch
or streaming rounds, and analyses their text for lookups."""

__version__ = "0.1.0"
