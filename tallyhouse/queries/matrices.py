"""Multiplication, sparse conversion and power iteration queries on the tall matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.folders import materialize
from tallyhouse.functions.vectors import nnz
from tallyhouse.operators.linalg import matrix
from tallyhouse.operators.skew import materialize_dimension
from tallyhouse.plans.text_jobs import multiply_matrix
from tallyhouse.queries.inputs import (
    MATRIX_WIDTH,
    write_text_files,
    new_output_path,
    read_for_parsing,
)
from tallyhouse.queries.shared_sql import sql_is_number
from tallyhouse.schemas import MATRIX_LINES, VECTOR_LINES
from tallyhouse.sources.quarantine import filter_well_formed
from tallyhouse.sources.records import parse_matrix, parse_vectors
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import publish_version

# The first, middle and last indices of a row, plus one that is out of bounds.
LOOKUP_INDICES = [0, 31, 63, 64]

_SQL_VALUES = "[try_cast(t AS DOUBLE) FOR t IN texts]"
_SQL_IS_VECTOR = f"""
    len(texts) = {MATRIX_WIDTH} AND list_bool_and([{sql_is_number("t")} FOR t IN texts])
"""

SQL_MATRIX = f"""(
    SELECT src_pos, f[1] AS row_id, {_SQL_VALUES} AS a FROM (
        SELECT src_pos, string_split(line, chr(9)) AS f,
               string_split(rtrim(f[2], ';'), ';') AS texts
        FROM matrix_lines
    ) WHERE {_SQL_IS_VECTOR}
)"""

SQL_VECTORS = f"""(
    SELECT src_pos, {_SQL_VALUES} AS x
    FROM (SELECT src_pos, string_split(rtrim(line, ';'), ';') AS texts FROM vector_lines)
    WHERE {_SQL_IS_VECTOR}
)"""


def _read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_well_formed(
        parse_matrix(read_for_parsing(spark, data_dir, MATRIX_LINES), MATRIX_WIDTH)
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_well_formed(
        parse_vectors(read_table(spark, data_dir, VECTOR_LINES), MATRIX_WIDTH)
    )


def matrix_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the matrix by the first weight vector, reading and writing text files."""
    matrix_path = write_text_files(read_for_parsing(spark, data_dir, MATRIX_LINES))
    vector_path = write_text_files(
        read_table(spark, data_dir, VECTOR_LINES), keep_order=True
    )
    return multiply_matrix(
        spark, matrix_path, vector_path, new_output_path(spark), MATRIX_WIDTH
    )


MATRIX_VECTOR_JOB_SQL = f"""
    SELECT row_id, list_dot_product(a, (SELECT arg_min(x, src_pos) FROM {SQL_VECTORS})) AS value
    FROM {SQL_MATRIX}
"""


def matrix_to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's non-zero indices and values, flagging rows suited to sparse storage."""
    return matrix.to_sparse_rows(_read_matrix(spark, data_dir)).select(
        "src_pos",
        "row_id",
        "sparse.size",
        nnz(col("sparse")).alias("nnz"),
        "is_sparse",
        "sparse.indices",
        "sparse.entries",
    )


MATRIX_TO_SPARSE_SQL = f"""
    SELECT src_pos, row_id, len(a)::INTEGER AS size, len(entries)::INTEGER AS nnz,
           2 * nnz <= size AS is_sparse,
           [i::INTEGER FOR i IN range(len(a)) IF a[i + 1] <> 0] AS indices, entries
    FROM (SELECT *, [v FOR v IN a IF v <> 0] AS entries FROM {SQL_MATRIX})
"""


def sparse_element_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up four indices in each sparse row, returning null where no element is stored."""
    return matrix.lookup_elements(
        matrix.to_sparse_rows(_read_matrix(spark, data_dir)), LOOKUP_INDICES
    )


SPARSE_ELEMENT_LOOKUP_SQL = f"""
    SELECT src_pos, row_id, element_index, nullif(a[element_index + 1], 0) AS value
    FROM (SELECT *, unnest({LOOKUP_INDICES}) AS element_index FROM {SQL_MATRIX})
"""


def matrix_times_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of every matrix row with every weight vector."""
    rows = _read_matrix(spark, data_dir)
    vectors = _read_vectors(spark, data_dir)
    return matrix.multiply_matrix_by_vectors(rows, vectors, MATRIX_WIDTH)


def _sql_vector_kind(values: str) -> str:
    return f"if(2 * len([v FOR v IN {values} IF v = 0]) >= len({values}), 'sparse', 'dense')"


MATRIX_TIMES_VECTORS_SQL = f"""
    SELECT src_pos AS row_pos, w.src_pos AS vector_pos,
           {_sql_vector_kind("a")} || '_' || {_sql_vector_kind("w.x")} AS pairing,
           list_dot_product(a, w.x) AS value
    FROM (SELECT *, unnest((SELECT list(vectors) FROM {SQL_VECTORS} vectors)) AS w
          FROM {SQL_MATRIX})
"""


def stored_sparse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix in sparse format, then multiply the stored rows by every weight vector."""
    sparse_rows = publish_version(
        matrix.to_sparse_rows(_read_matrix(spark, data_dir)), new_output_path(spark)
    )
    return matrix.multiply_sparse_by_vectors(
        sparse_rows, _read_vectors(spark, data_dir), MATRIX_WIDTH
    )


STORED_SPARSE_PRODUCTS_SQL = MATRIX_TIMES_VECTORS_SQL


def matrix_long_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transposed matrix by its row sums, a distributed vector with one entry per row.

    The result is the dot product of each column with the sum of all columns.
    """
    entries = materialize(
        matrix.to_coordinate_format(_read_matrix(spark, data_dir)), "entries"
    )
    row_sums = entries.groupBy(col("row").alias("index")).agg(
        F.sum("value").alias("value")
    )
    product = matrix.multiply_distributed_vector(
        entries, materialize_dimension(row_sums), transposed=True
    )
    return product.withColumnRenamed("index", "column_index")


MATRIX_LONG_VECTOR_PRODUCT_SQL = f"""
    SELECT column_index, sum(cell * row_sum) AS value FROM (
        SELECT unnest(range(len(a)))::INTEGER AS column_index, unnest(a) AS cell, row_sum
        FROM (SELECT a, list_sum(a) AS row_sum FROM {SQL_MATRIX})
    ) WHERE cell <> 0 GROUP BY column_index
"""


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix: the pairwise dot products of the matrix columns."""
    return matrix.gram(_read_matrix(spark, data_dir), MATRIX_WIDTH)


MATRIX_GRAM_SQL = f"""
    SELECT i::INTEGER AS i, j::INTEGER AS j, sum(left_value * right_value) AS value FROM (
        SELECT i, a[i + 1] AS left_value,
               unnest(range(i, len(a))) AS j, unnest(a[i + 1:]) AS right_value
        FROM (SELECT a, unnest(range(len(a))) AS i FROM {SQL_MATRIX})
    ) GROUP BY ALL
"""


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the leading right singular vector and singular value with 20 power iterations."""
    return matrix.compute_leading_singular_vector(
        _read_matrix(spark, data_dir), MATRIX_WIDTH
    )


MATRIX_POWER_ITERATION_SQL = f"""
    WITH RECURSIVE cells AS (
        SELECT src_pos, unnest(range(len(a)))::INTEGER AS column_index, unnest(a) AS cell
        FROM {SQL_MATRIX}
    ), directions(iteration, column_index, component) AS (
        SELECT DISTINCT 0, column_index, 0.125::DOUBLE FROM cells
        UNION ALL
        SELECT iteration + 1, column_index,
               sum(cell * image) / sqrt(sum(sum(cell * image) ** 2) OVER ())
        FROM (SELECT iteration, src_pos, sum(cell * component) AS image
              FROM directions JOIN cells USING (column_index) WHERE iteration < 20 GROUP BY ALL)
        JOIN cells USING (src_pos) GROUP BY iteration, column_index
    ), direction AS (
        SELECT column_index, component FROM directions WHERE iteration = 20 AND isfinite(component)
    )
    SELECT *, (
        SELECT sqrt(sum(image * image)) FROM (
            SELECT sum(cell * component) AS image
            FROM direction JOIN cells USING (column_index) GROUP BY src_pos)
    ) AS singular_value
    FROM direction
"""
