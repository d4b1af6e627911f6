"""Indexing and one-hot encoding for categorical columns of any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.functions.numeric import finite_or_null
from riskloom.functions.sql_text import quoted
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import with_row_index


@dataclass(frozen=True)
class Encoding:
    """A lookup table with the ``index`` of each category, and the cardinality of each column.

    A category is a ``text`` or ``number`` value of a ``column``. The table is joined to the rows
    being encoded and is never collected to the driver.
    """

    categories: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Encoding":
        """Learn the categories of string and numeric columns in one scan.

        Categories are ordered by descending frequency, then ascending value. Strings are not
        normalized; null, NaN and infinite values are excluded.
        """
        counts = (
            df.select(F.inline(F.array(*[_cell(df, name) for name in columns])))
            .dropna(how="all", subset=["text", "number"])
            .groupBy("column", "text", "number")
            .count()
        )
        categories = with_row_index(
            counts, "column", [F.desc("count"), "text", "number"], "index"
        )
        sizes = dict(categories.groupBy("column").count().collect())
        return cls(
            categories.drop("count"), {name: sizes.get(name, 0) for name in columns}
        )

    def indexed(self, df: DataFrame, output_names: Mapping[str, str]) -> DataFrame:
        """Add each column's zero-based category index under its name in ``output_names``.

        Missing and unseen values share the next free index.
        """
        for column, output_name in output_names.items():
            category_field, value = _category(df, column)
            column_categories = self.categories.filter(F.col("column") == column)
            lookup = column_categories.select(
                F.col(category_field).alias("_category"), F.col("index").alias("_index")
            )
            joined = lookup_join(
                df.withColumn("_category", value), lookup, ["_category"], "left"
            )
            index = F.coalesce("_index", F.lit(self.sizes[column])).cast("int")
            df = joined.withColumn(output_name, index).drop("_category", "_index")
        return df

    def one_hot(self, column: str, index: Column) -> Column:
        """Return an array with one element per category: 1 at ``index`` and 0 elsewhere."""
        n_categories = self.sizes[column]
        zero = F.lit(0.0)
        padded = F.concat(
            F.array_repeat(zero, index),
            F.lit([1.0]),
            F.array_repeat(zero, n_categories),
        )
        return F.slice(padded, 1, n_categories)

    def vectors(self, df: DataFrame, numeric_columns: Sequence[str] = ()) -> DataFrame:
        """Replace the finite ``numeric_columns`` and encoded columns with a sparse ``features`` vector.

        A row stores only its numeric values and one entry per encoded column, at any vector size.
        """
        nonempty_columns = [column for column, size in self.sizes.items() if size]
        index_columns = {
            column: f"_index_{slot}" for slot, column in enumerate(nonempty_columns)
        }
        one_hot_columns = [f"_block_{slot}" for slot in range(len(nonempty_columns))]
        df = self.indexed(df, index_columns)
        for (column, index_column), one_hot_column in zip(
            index_columns.items(), one_hot_columns
        ):
            # Cardinality metadata lets the encoder skip a scan. The encoder drops the last index.
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": self.sizes[column] + 1}
            }
            df = df.withMetadata(index_column, metadata)
            df = (
                OneHotEncoder(inputCol=index_column, outputCol=one_hot_column)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_columns, *one_hot_columns], outputCol="features"
        )
        return assembler.transform(df).drop(
            *numeric_columns, *self.sizes, *index_columns.values(), *one_hot_columns
        )


def _category(df: DataFrame, column: str) -> tuple[str, Column]:
    """Return a column's category field (``text`` or ``number``) and its category expression."""
    value = F.col(quoted(column))
    if isinstance(df.select(value).schema[0].dataType, StringType):
        return "text", value
    return "number", finite_or_null(value.cast("double"))


def _cell(df: DataFrame, column: str) -> Column:
    category_field, value = _category(df, column)
    null_fields = {
        "text": F.lit(None).cast("string"),
        "number": F.lit(None).cast("double"),
    }
    fields = {"column": F.lit(column), **null_fields, category_field: value}
    return F.struct(*[field.alias(name) for name, field in fields.items()])
