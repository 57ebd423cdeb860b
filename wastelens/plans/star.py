"""Star schema for the dashboard: a fact table with retailer, product and label dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.functions.comparison import fingerprint
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import running_totals
from wastelens.plans.load import LoadReport
from wastelens.schemas import PROCESSED_SCHEMA
from wastelens.scratch import materialize
from wastelens.sources.catalog import DayTable, ExternalTable
from wastelens.sources.lake import DEFAULT_TABLE, Lake, write_folder

KEY_BITS = 63


@dataclass(frozen=True)
class Dimension:
    """Attribute columns that are replaced by a surrogate key in the fact table."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The surrogate key column name, shared by the dimension and fact tables."""
        return f"{self.name}_key"


DIMENSIONS = (
    Dimension("retailer", ("retailer_type", "retailer_detail")),
    Dimension("product", ("food_type", "food_detail")),
    Dimension("label", ("label_type", "label_language")),
)
KEYS = tuple(dimension.key for dimension in DIMENSIONS)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in the fact table does not match exactly one dimension row."""


@dataclass(frozen=True)
class StarModel:
    """Star schema of ``<table>_facts``, ``<table>_retailer``, ``<table>_product`` and ``<table>_label``."""

    spark: SparkSession
    lake: Lake
    table: str = DEFAULT_TABLE

    def facts(self) -> DayTable:
        """Return the fact table, with one row per item, partitioned by collection day."""
        name = f"{self.table}_facts"
        return DayTable(self.spark, self.lake, name, self.lake.warehouse(name))

    def dimension(self, dimension: Dimension) -> ExternalTable:
        """Return the dimension table, with one row per distinct combination of its attributes."""
        name = f"{self.table}_{dimension.name}"
        return ExternalTable(self.spark, self.lake, name, self.lake.warehouse(name))

    def build(self, items: DataFrame, key_bits: int = KEY_BITS) -> LoadReport:
        """Rebuild the star schema from processed items, then validate referential integrity.

        Surrogate keys are hashes of the attributes, so they are deterministic and the facts need no lookup join.
        A few hash collisions are expected among billions of values; colliding members get keys -1, -2 and so on.
        """
        members = materialize(_dimension_members(items))
        fact_df = items
        for dimension in DIMENSIONS:
            hash_key = F.shiftrightunsigned(
                fingerprint(dimension.columns), 64 - key_bits
            )
            dim_df = members.filter(F.col("dimension") == dimension.name).select(
                "member.*"
            )
            dim_df = dim_df.toDF(*dimension.columns).withColumn(dimension.key, hash_key)
            fact_df = fact_df.withColumn(dimension.key, hash_key)
            collisions = (
                dim_df.groupBy(dimension.key).count().filter(F.col("count") > 1)
            )
            if not collisions.isEmpty():
                fallback_keys = _assign_fallback_keys(
                    dim_df.join(collisions, dimension.key, "left_semi"), dimension
                )
                dim_df = _rekey(dim_df, fallback_keys, dimension)
                fact_df = _rekey(fact_df, fallback_keys, dimension)
            table = self.dimension(dimension)
            write_folder(
                dim_df.select(dimension.key, *dimension.columns),
                table.folder,
                replace="everything",
            )
            table.register()
            fact_df = fact_df.drop(*dimension.columns)
        report = LoadReport(self.facts().replace_all(fact_df))
        self.check()
        return report

    def check(self) -> None:
        """Raise ``ReferentialIntegrityError`` unless every stored foreign key matches exactly one dimension row."""
        keys = (
            self.facts()
            .read()
            .unpivot([], list(KEYS), "name", "key")
            .withColumn("rows", F.lit(0))
        )
        for dimension in DIMENSIONS:
            keys = keys.union(
                self.dimension(dimension)
                .read()
                .select(F.lit(dimension.key), dimension.key, F.lit(1))
            )
        match_counts = keys.groupBy("name", "key").agg(F.sum("rows").alias("rows"))
        invalid = match_counts.filter(F.col("rows") != 1).first()
        if invalid is not None:
            raise ReferentialIntegrityError(
                f"{invalid['name']} {invalid['key']} has {invalid['rows']} dimension rows"
            )

    def read(self) -> DataFrame:
        """Join the facts to their dimensions and return the three keys followed by the processed columns."""
        df = self.facts().read()
        for dimension in DIMENSIONS:
            df = lookup_join(df, self.dimension(dimension).read(), [dimension.key])
        return df.select(*KEYS, *PROCESSED_SCHEMA.names)


def _dimension_members(items: DataFrame) -> DataFrame:
    """Return the distinct members of all dimensions in a single scan."""

    def to_member_struct(dimension: Dimension) -> Column:
        values = (
            F.col(name).alias(f"value_{index}")
            for index, name in enumerate(dimension.columns)
        )
        return F.struct(*values).alias(dimension.name)

    return (
        items.select(*map(to_member_struct, DIMENSIONS))
        .unpivot([], None, "dimension", "member")
        .distinct()
    )


def _assign_fallback_keys(colliding_df: DataFrame, dimension: Dimension) -> DataFrame:
    members = colliding_df.select(F.struct(*dimension.columns).alias("member"))
    fallback_keys = running_totals(members, [F.col("member")], {"spare_key": F.lit(-1)})
    return fallback_keys.select("member", "spare_key")


def _rekey(df: DataFrame, fallback_keys: DataFrame, dimension: Dimension) -> DataFrame:
    """Replace colliding keys with fallback keys, joining on a struct because its field comparison is null-safe."""
    joined_df = lookup_join(
        df.withColumn("member", F.struct(*dimension.columns)), fallback_keys, ["member"]
    )
    return joined_df.withColumn(
        dimension.key, F.coalesce("spare_key", dimension.key)
    ).drop("member", "spare_key")
