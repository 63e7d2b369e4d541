"""Text documents: split into lines and space-separated tokens, count words and blank lines.

Lines come from ``documents.text`` split at line feeds; tokens follow the classic
``split(" ")`` rule (see :func:`quarry.functions.text.space_tokens`). Everything is an
``explode`` plus grouped counts, so the work is spread by document and by token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import explode_lines, explode_tokens, line_counts, word_counts
from quarry.session import fresh_dir, read_table
from quarry.sources.sinks import write_text_lines


def document_lines(documents: DataFrame) -> DataFrame:
    return explode_lines(documents, "doc_id", "text")


def document_tokens(documents: DataFrame) -> DataFrame:
    """One row per token: doc_id, line_index, token_index, token."""
    return explode_tokens(document_lines(documents), ["doc_id", "line_index"])


@dataclass
class TokenDumpResult:
    output_path: str
    tokens: DataFrame
    blank_lines: int


def run_token_dump(documents: DataFrame, output_path: str) -> TokenDumpResult:
    """Write every token as one text line and report the number of exactly empty lines.

    The blank-line count is a plain aggregate over the same lines (a second, column-pruned
    scan) rather than an accumulator, so retried tasks cannot count twice. Fails if
    ``output_path`` exists.
    """
    lines = document_lines(documents)
    write_text_lines(explode_tokens(lines, ["doc_id", "line_index"]), output_path, column="token")
    blank = int(line_counts(lines).first()["blank_lines"])
    return TokenDumpResult(output_path, document_tokens(documents), blank)


def documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def token_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = run_token_dump(documents_table(spark, data_dir), fresh_dir(spark, "token-dump"))
    return result.tokens


def blank_line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_counts(document_lines(documents_table(spark, data_dir)))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(document_tokens(documents_table(spark, data_dir)))


# ---- SQL statements of the same results --------------------------------------------------

_LINES_SQL = """
SELECT doc_id, CAST(u.i - 1 AS INTEGER) AS line_index, u.line
FROM (
  SELECT doc_id,
         string_split(CASE WHEN text LIKE '%' || chr(10) THEN text[1:length(text) - 1] ELSE text END,
                      chr(10)) AS parts
  FROM documents WHERE text IS NOT NULL AND text <> ''
) d, LATERAL (SELECT generate_subscripts(d.parts, 1) AS i, unnest(d.parts) AS line) u
"""

_TOKENS_SQL = f"""
SELECT doc_id, line_index, CAST(t.j - 1 AS INTEGER) AS token_index, t.token
FROM (
  SELECT doc_id, line_index,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM ({_LINES_SQL}) l
) x, LATERAL (SELECT generate_subscripts(x.toks, 1) AS j, unnest(x.toks) AS token) t
"""

TOKENS_SQL = _TOKENS_SQL

BLANK_LINES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS blank_lines
FROM ({_LINES_SQL}) l
"""

WORD_COUNT_SQL = f"""
SELECT token, CAST(count(*) AS BIGINT) AS occurrences FROM ({_TOKENS_SQL}) t GROUP BY token
"""
