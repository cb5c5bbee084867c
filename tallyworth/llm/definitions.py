"""Reference DuckDB queries over the ``documents`` table, for the job outputs that can be expressed in SQL."""

from importlib.resources import files

_SQL_DIR = files("tallyworth.llm") / "sql"

# Reproduces the full output of the substring_dedup job.
KEPT_WORDS_SQL = (_SQL_DIR / "kept_words.sql").read_text(encoding="utf-8")

# Reproduces the first six columns of the license_report job.
LICENSE_PHRASES_SQL = (_SQL_DIR / "license_phrases.sql").read_text(encoding="utf-8")
