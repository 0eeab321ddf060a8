"""Text jobs: word counts over text files, positioned tokens, wrapped lines, pages and phrase search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.phrases import find_phrases, phrase_index
from tessera.operators.text import paginate, tokenize, word_count, wrap_lines
from tessera.session import checkpoint, fresh_dir, store
from tessera.sinks.files import write_text_lines
from tessera.sources.files import scan_text_lines
from tessera.sources.tables import read_table


def word_count_job(spark: SparkSession, text_path: str, output_dir: str | None = None) -> DataFrame:
    """Text files in; ``word count`` lines ordered by word across the output files."""
    out = output_dir or fresh_dir(spark, "word_count")
    counts = word_count(scan_text_lines(spark, text_path), "value").transform(checkpoint)
    write_text_lines(counts, out, F.format_string("%s %d", F.col("word"), F.col("count")))
    return counts


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, pos, word`` for every word of the book lines."""
    lines = read_table(spark, tables_dir, "book_lines")
    return tokenize(lines, "line", keep=("file_name", "line_no"))


def wrap_document_lines(spark: SparkSession, tables_dir: str, width: int = 52) -> DataFrame:
    """``doc_id, line_no, line``: the documents cut into display lines."""
    return wrap_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), width)


def paginate_documents(spark: SparkSession, tables_dir: str, width: int = 52, height: int = 10) -> DataFrame:
    """``doc_id, page_no, start_offset, n_chars, text``: pages of the wrapped documents."""
    return paginate(read_table(spark, tables_dir, "documents").select("doc_id", "text"), width, height)


def phrase_search(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = ("of the", "in der"), index_dir: str | None = None) -> DataFrame:
    """``phrase, doc_id, page_no, hits``: the pages of the documents on which each phrase begins.

    The index stays in ``index_dir``; :func:`tessera.operators.phrases.find_phrases` answers further searches from it.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_phrases(store(phrase_index(docs), index_dir or fresh_dir(spark, "phrase_index")), phrases)


# In DuckDB the separator class is spelled out: ASCII punctuation, the Unicode
# white-space characters and U+001C..U+001F.
_DUCK_SEPARATORS = (
    r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~"""
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

TOKENIZE_LINES_SQL = f"""
WITH t AS (
  SELECT file_name, line_no, unnest(regexp_extract_all(lower(line), '[^{_DUCK_SEPARATORS.replace("'", "''")}]+')) AS word,
         generate_subscripts(regexp_extract_all(lower(line), '[^{_DUCK_SEPARATORS.replace("'", "''")}]+'), 1) - 1 AS pos
  FROM book_lines
)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, word FROM t
"""

WRAP_DOCUMENT_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '(?s).{1,52}\z|.{0,51} |.{52}')) AS line,
         generate_subscripts(regexp_extract_all(text, '(?s).{1,52}\z|.{0,51} |.{52}'), 1) - 1 AS line_no
  FROM documents
)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line FROM l
"""

PAGINATE_DOCUMENTS_SQL = f"""
WITH l AS ({WRAP_DOCUMENT_LINES_SQL}),
p AS (
  SELECT doc_id, CAST(line_no // 10 AS INTEGER) AS page_no,
         string_agg(line, '' ORDER BY line_no) AS text
  FROM l GROUP BY 1, 2
)
SELECT doc_id, page_no,
       CAST(coalesce(sum(length(text)) OVER (PARTITION BY doc_id ORDER BY page_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start_offset,
       CAST(length(text) AS BIGINT) AS n_chars, text
FROM p
"""

# Places come from the lengths of all words and separators before, and pages from their offsets.
PHRASE_SEARCH_SQL = f"""
WITH c AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[{_DUCK_SEPARATORS.replace("'", "''")}]*[^{_DUCK_SEPARATORS.replace("'", "''")}]+')) AS chunk,
         generate_subscripts(regexp_extract_all(text, '[{_DUCK_SEPARATORS.replace("'", "''")}]*[^{_DUCK_SEPARATORS.replace("'", "''")}]+'), 1) AS pos
  FROM documents
),
w AS (
  SELECT doc_id, pos, regexp_extract(chunk, '[^{_DUCK_SEPARATORS.replace("'", "''")}]+$') AS word,
         sum(length(chunk)) OVER (PARTITION BY doc_id ORDER BY pos) AS ends
  FROM c
),
h AS (
  SELECT a.doc_id, lower(a.word) || ' ' || lower(b.word) AS phrase, a.ends - length(a.word) AS starts
  FROM w a JOIN w b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
  WHERE lower(a.word) || ' ' || lower(b.word) IN ('of the', 'in der')
)
SELECT h.phrase, h.doc_id, p.page_no, count(*) AS hits
FROM h JOIN ({PAGINATE_DOCUMENTS_SQL}) p
  ON p.doc_id = h.doc_id AND h.starts >= p.start_offset AND h.starts < p.start_offset + p.n_chars
GROUP BY ALL
"""
