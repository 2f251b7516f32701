"""Sales figures by day, month and year for the shop's dashboards.

What is stored per day serves any longer period: sums per customer, and a
sketch of the line values from which percentiles of merged days can be read.
New sales, late ones too, change only the days they fall on, and only the
periods with such a day are reported again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import double_text, integer_text, line_value_exact, line_value_large, total_value
from basketlens.operators.percentiles import merge_sketches, sketch_percentiles, value_sketch
from basketlens.operators.rfm import unit_monetary
from basketlens.plans.keyed_table import KeyedTable
from basketlens.session import materialize
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import stable_id

DASHBOARD_INDEX = "idx-sales-dashboard"
GRAINS = ("day", "month", "year")
PERIOD = ["grain", "period_start"]
_SUMS = ("sales", "exact", "large")


def _periods(day: Column) -> Column:
    """The day, month and year of a date."""
    return F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc(day, g).alias("period_start") if g != "day" else day.alias("period_start")) for g in GRAINS)))


def _by_period(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_p", _periods(F.col("day"))).select("*", "_p.*").drop("_p")


class SalesDashboard:
    """Daily figures below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.days = KeyedTable(spark, f"{root}/days", "day", "day date, customer_id bigint, sales bigint, exact decimal(38,12), large double")
        self.values = KeyedTable(spark, f"{root}/values", "day", "day date, sketch binary")
        self.firsts = KeyedTable(spark, f"{root}/firsts", "customer_id", "customer_id bigint, day date")

    def add(self, sales: DataFrame, change: str, index_sink: dict | None = None) -> DataFrame:
        """Take in new sales and return the figures of every period they change.

        With ``index_sink`` these go to the dashboard index, one document per
        period.  Sales under the name of an earlier ``change`` are not counted again.
        """
        sales = sales.select(F.to_date("ts").alias("day"), "customer_id", "quantity", "unit_price")
        value = (F.col("quantity"), F.col("unit_price"))
        sums = sales.groupBy("day", "customer_id").agg(F.count("*").alias("sales"), F.sum(line_value_exact(*value)).alias("exact"), F.sum(line_value_large(*value)).alias("large"))
        sums = materialize(sums)
        firsts = sums.groupBy("customer_id").agg(F.min("day").alias("day"))
        known = self.firsts.read_keys(firsts).select("customer_id", F.col("day").alias("old"))
        moved = known.join(firsts, "customer_id").filter("day < old").select(F.col("old").alias("day"))  # these days lose a new customer
        touched = materialize(sums.select("day").union(moved).distinct())

        self.days.update(sums, change, lambda rows: rows.groupBy("day", "customer_id").agg(*(F.sum(c).alias(c) for c in _SUMS)))
        sketches = sales.groupBy("day").agg(value_sketch(unit_monetary(*value)).alias("sketch"))
        self.values.update(sketches, change, lambda rows: rows.groupBy("day").agg(merge_sketches("sketch").alias("sketch")))
        self.firsts.update(firsts, change, lambda rows: rows.groupBy("customer_id").agg(F.min("day").alias("day")))

        figures = materialize(self.figures(touched))
        if index_sink:
            doc_id = stable_id("period", F.col("grain"), F.col("period_start"))
            text = {"grain": F.col("grain"), "periodStart": F.col("period_start").cast("string")}
            text |= {name: integer_text(F.col(c)) for name, c in (("sales", "sales"), ("customers", "customers"), ("newCustomers", "new_customers"))}
            text |= {name: double_text(F.col(c)) for name, c in (("revenue", "revenue"), ("medianValue", "median_value"), ("p95Value", "p95_value"))}
            document = F.to_json(F.struct(*(c.alias(name) for name, c in text.items())))
            write_documents(figures.select(F.lit(DASHBOARD_INDEX).alias("index"), doc_id.alias("doc_id"), document.alias("doc")), batch_size=10, **index_sink)
        return figures

    def figures(self, days: DataFrame | None = None) -> DataFrame:
        """Figures of all periods, or of those with one of ``days``; only the stored days of these years are read."""
        read, wanted = KeyedTable.read, lambda rows: rows
        if days is not None:
            year = F.trunc("day", "year")
            whole = days.select(year.alias("year")).distinct().select(F.explode(F.sequence("year", F.date_sub(F.add_months("year", 12), 1))).alias("day"))
            periods = _by_period(days).select(*PERIOD).distinct()
            read, wanted = (lambda table: table.read_keys(whole)), (lambda rows: rows.join(periods, PERIOD, "left_semi"))
        daily = wanted(_by_period(read(self.days))).groupBy(*PERIOD, "customer_id").agg(*(F.sum(c).alias(c) for c in _SUMS))
        sums = daily.groupBy(*PERIOD).agg(F.sum("sales").alias("sales"), total_value(F.sum("exact"), F.sum("large")).alias("revenue"), F.count("*").alias("customers"))
        new = wanted(_by_period(self.firsts.read())).groupBy(*PERIOD).agg(F.count("*").alias("new_customers"))
        values = wanted(_by_period(read(self.values))).groupBy(*PERIOD).agg(merge_sketches("sketch").alias("sketch"))
        values = values.select(*PERIOD, sketch_percentiles(F.col("sketch"), [50, 95]).alias("p"))
        rows = sums.join(new, PERIOD, "left").join(values, PERIOD)
        return rows.select(*PERIOD, "sales", "revenue", "customers", F.coalesce("new_customers", F.lit(0)).alias("new_customers"), F.col("p")[0].alias("median_value"), F.col("p")[1].alias("p95_value"))
