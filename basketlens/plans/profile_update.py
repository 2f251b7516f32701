"""Regular update of the stored customer profiles from the files landed since the last run.

A run writes down the files it takes in before it changes any profile.  The
list counts once the profile table's log names the run, so a run that fails
takes in nothing, and the next one reads its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import timestamp_lit
from basketlens.operators import rfm as rfm_ops
from basketlens.operators.centroids import SegmentModel
from basketlens.plans.snapshot import RfmSnapshot
from basketlens.session import list_names, materialize
from basketlens.sinks.bulk import write_documents
from basketlens.sinks.documents import SEGMENT_INDEX, cluster_document, daily_index, segment_document_id
from basketlens.sources.formats import parse_json_transactions
from basketlens.sources.landing import DEFAULT_BUCKET, in_folder

RESULT = "customer_id bigint, new_sales bigint, recency double, frequency double, monetary double, previous_cluster int, cluster int"


class ProfileStore:
    """Profiles, the files they were built from, and rejected lines, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.profiles = RfmSnapshot(spark, f"{self.root}/profiles")

    def files(self) -> DataFrame:
        """(path, as_of) of every file taken in, with the time that its run counted recency to."""
        runs = [n for n in list_names(self.spark, f"{self.root}/files") if self.profiles.table.has(n)]
        if not runs:
            return self.spark.createDataFrame([], "path string, as_of timestamp")
        return self.spark.read.parquet(*(f"{self.root}/files/{run}" for run in runs))

    def rejects(self) -> DataFrame:
        """(path, value, reason) of the bad lines in these files."""
        runs = [n for n in list_names(self.spark, f"{self.root}/rejects") if self.profiles.table.has(n)]
        return self.spark.read.schema("path string, value string, reason string").parquet(*(f"{self.root}/rejects/{run}" for run in runs))

    def update(
        self,
        lines: DataFrame,
        model: SegmentModel,
        as_of: str,
        landed_before: str | None = None,
        index_sink: dict | None = None,
        bucket: str = DEFAULT_BUCKET,
    ) -> DataFrame:
        """Take in the new files of the segmentation folders, or those that landed before a time.

        Returns a row per customer with a sale in them: the profile over all
        files, the segment by ``model`` and that of the stored profile as of the
        last run.  Only the paths of old files are read, and only the parts of
        the profile table with these customers.  New segments go to the process
        index of the day of ``as_of`` when ``index_sink`` is given.
        """
        wanted = in_folder(F.col("path"), "KMeans", "Training", bucket) | in_folder(F.col("path"), "KMeans", "Process", bucket)
        files = lines.where(wanted).groupBy("path").agg(F.max("modified_at").alias("modified_at"))
        if landed_before:
            files = files.where(F.col("modified_at") < timestamp_lit(landed_before))
        old = self.files()
        fresh = materialize(files.join(old, "path", "left_anti").select("path", timestamp_lit(as_of).alias("as_of")))
        if fresh.isEmpty():
            return self.spark.createDataFrame([], RESULT)
        last_run = old.agg(F.max("as_of")).first()[0]

        run = f"run-{uuid.uuid4().hex}"
        fresh.write.parquet(f"{self.root}/files/{run}")
        parsed = parse_json_transactions(lines.select("path", "value").join(fresh, "path", "left_semi")).persist()
        try:
            parsed.where("NOT valid").select("path", "value", "reason").write.parquet(f"{self.root}/rejects/{run}")
            sales = materialize(rfm_ops.rfm_state(parsed.where("valid")))
        finally:
            parsed.unpersist()
        before = materialize(self.profiles.state(sales))
        self.profiles.add(sales, run)

        segment = lambda rows, moment, name: model.assign(rfm_ops.rfm_from_state(rows, moment)).withColumnRenamed("cluster", name).drop("distance")
        now = segment(rfm_ops.merge_states(before.unionByName(sales)), as_of, "cluster")
        then = segment(before, last_run or as_of, "previous_cluster").select("customer_id", "previous_cluster")
        result = now.join(sales.select("customer_id", F.col("frequency_count").alias("new_sales")), "customer_id").join(then, "customer_id", "left")
        result = materialize(result.select("customer_id", "new_sales", "recency", "frequency", "monetary", "previous_cluster", "cluster"))
        if index_sink:
            doc_id = segment_document_id(F.col("customer_id"))
            document = cluster_document(doc_id, F.col("customer_id"), F.col("cluster"))
            index = daily_index(SEGMENT_INDEX, timestamp_lit(as_of))
            write_documents(result.select(index.alias("index"), doc_id.alias("doc_id"), document.alias("doc")), batch_size=10, **index_sink)
        return result
