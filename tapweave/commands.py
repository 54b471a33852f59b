"""Path-based entry points for the jobs. The CLI is generated from these signatures and docstrings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapweave import schemas
from tapweave.jobs import exports, feeds, flows, models, rewrite, samples, sql
from tapweave.jobs.ingest import PacketTable
from tapweave.jobs.rejects import write_rejects
from tapweave.learning.flow_models import FlowModel
from tapweave.operators.labels import Classes
from tapweave.plans.catalog import find_query
from tapweave.settings import DEFAULTS, DEFAULT_CLASSES, Settings
from tapweave.sinks.csv import write_csv
from tapweave.sources.captures import audit_captures
from tapweave.sources.csv_exports import read_flow_csv, read_lines
from tapweave.sources.folders import describe_captures, list_files
from tapweave.storage import Location
from tapweave.streaming.captures import (
    ArrivingFlows,
    FlowMirror,
    FolderMirror,
    LiveClassSummary,
)
from tapweave.streaming.feeds import announce_new_files, read_feed
from tapweave.streaming.flows import LiveFlows, LiveTlsMix
from tapweave.streaming.live import LiveTable
from tapweave.streaming.packets import LiveSamples, LiveSizeHistogram, LiveTraffic
from tapweave.streaming.sessions import LiveSessions


@dataclass
class Commands:
    """Job commands that share a Spark session, settings and class names."""

    spark: SparkSession
    settings: Settings = DEFAULTS
    class_names: Sequence[str] = DEFAULT_CLASSES

    def _classes(self, captures: str = "") -> Classes:
        return Classes.of(self.spark, self.class_names, self.settings, captures)

    def _packets(self, feed: str) -> DataFrame:
        Location(self.spark, feed).require_present()
        return self.spark.read.schema(schemas.PACKETS).parquet(feed)

    def _files(self, folder: str) -> DataFrame:
        return list_files(self.spark, folder)

    def discover(self, captures: str, output: str = "output.csv") -> None:
        """Recursively list candidate capture files without opening them."""
        write_csv(describe_captures(self._files(captures)), output)

    def audit(self, captures: str, output: str = "output.csv") -> None:
        """Report each capture's format and validity, and how much of a corrupt capture is intact."""
        write_csv(audit_captures(self._files(captures), self.settings), output)

    def ingest(self, captures: str, table: str) -> None:
        """Load captures into a packet table, skipping those already ingested."""
        packet_table = PacketTable(self.spark, table, self.settings)
        packet_table.add(self._files(captures))
        write_rejects(packet_table.rejected(), f"{table}/rejected.csv")

    def flows(self, captures: str, output: str = "output.csv") -> None:
        """Write the flow dataset as CSV, with one row per capture."""
        flows.write_flow_dataset(
            self._files(captures), output, self._classes(captures), self.settings
        )

    def reports(self, captures: str, name: str = "output") -> None:
        """Write the class summary to NAME-1.csv and the TLS mix to NAME-2.csv, reading the captures once."""
        flows.write_flow_reports(
            self._files(captures), name, self._classes(captures), self.settings
        )

    def class_summary(self, captures: str, name: str = "output") -> None:
        """Write flow, byte and packet counts per class to NAME-1.csv."""
        flows.write_class_summary(
            self._files(captures), name, self._classes(captures), self.settings
        )

    def tls_mix(self, captures: str, name: str = "output") -> None:
        """Write flow, packet and byte counts by TLS usage and HTTP version to NAME-2.csv."""
        flows.write_tls_mix(
            self._files(captures), name, self._classes(captures), self.settings
        )

    def size_histogram(self, captures: str, folder: str) -> None:
        """Write a size histogram of the relevant packets to FOLDER/hist-1.csv."""
        samples.write_size_histogram(self._files(captures), folder, self.settings)

    def sample_csv(self, captures: str, output: str = "output.csv") -> None:
        """Write the masked bytes and label of every relevant packet to a single wide CSV file."""
        samples.write_sample_csv(
            self._files(captures), output, self._classes(captures), self.settings
        )

    def sample_shards(self, captures: str, folder: str) -> None:
        """Shuffle masked, labelled samples from new captures into the shards in FOLDER."""
        shards = samples.SampleShards(
            self.spark, folder, self._classes(captures), self.settings
        )
        shards.add(self._files(captures))
        write_rejects(shards.rejected(), f"{folder}/rejected.csv")

    def export_shards(self, shards: str, folder: str) -> None:
        """Export each shard as a raw matrix file, for training code that does not read Parquet."""
        samples.SampleShards(self.spark, shards, self._classes(), self.settings).export(
            folder
        )

    def payload_samples(self, captures: str, folder: str) -> None:
        """Write each flow's leading payload bytes and label to the Parquet table FOLDER/samples."""
        samples.write_payload_samples(
            self._files(captures), folder, self._classes(captures), self.settings
        )

    def sql(
        self, captures: str, dataset: str, statement: str, output: str = "output.csv"
    ) -> None:
        """Run a SQL statement on the flows, names, psizes and dataset (CSV input) views, and write the result."""
        dataset_df = read_flow_csv(self.spark, dataset, self.settings)
        classes = self._classes(captures)
        sql.write_sql_report(
            self._files(captures), dataset_df, statement, output, classes, self.settings
        )

    def feed_flows(self, feed: str, output: str) -> None:
        """Write flow rows from a Parquet packet feed, and list unsupported link types."""
        feeds.write_feed_flows(
            self._packets(feed), output, self._classes(), self.settings
        )

    def reassemble(self, feed: str, output: str) -> None:
        """Write the reassembled byte streams of all TCP connections in a Parquet packet feed."""
        feeds.write_byte_streams(self._packets(feed), output, self.settings)

    def rebuild(self, feed: str, folder: str) -> None:
        """Rebuild pcap files from a Parquet packet feed."""
        feeds.write_captures(self._packets(feed), folder, self.settings)

    def mask(self, captures: str, folder: str) -> None:
        """Copy the captures with their IP addresses and ports masked."""
        rewrite.export_masked(self._files(captures), folder, self.settings)

    def split(self, captures: str, folder: str) -> None:
        """Write one capture per TCP or UDP connection."""
        rewrite.split_by_connection(self._files(captures), folder, self.settings)

    def tls_stats(self, dataset: str) -> None:
        """Log flow counts by TLS usage and HTTP version for a CSV dataset."""
        exports.log_tls_counts(read_lines(self.spark, dataset))

    def validate(self, dataset: str, quarantine: str = "invalid.csv") -> None:
        """Validate every line of a CSV dataset, and write invalid lines to QUARANTINE."""
        exports.validate_dataset(
            read_lines(self.spark, dataset), quarantine, self.settings
        )

    def merge(self, dataset: str, output: str = "output.csv") -> None:
        """Merge a folder of CSV exports into a single typed, validated file."""
        exports.merge_datasets(read_lines(self.spark, dataset), output, self.settings)

    def train(self, dataset: str, model: str) -> None:
        """Train a classifier on a CSV dataset written by the flows or merge command, and save the model."""
        training_df = read_flow_csv(self.spark, dataset, self.settings)
        models.train_capture_model(training_df, self._classes(), model, self.settings)

    def classify(self, captures: str, model: str, output: str = "output.csv") -> None:
        """Predict the class of each capture with a saved model."""
        flow_model = FlowModel.load(self.spark, model)
        rejects_path = f"{output}.rejected.csv"
        predictions_df = models.classify_files(
            self._files(captures),
            flow_model,
            self._classes(captures),
            rejects_path,
            self.settings,
        )
        write_csv(predictions_df, output)

    def _follow(
        self,
        live_table: LiveTable,
        feed: str,
        snapshot: str | None,
        schema: str = schemas.PACKETS,
    ) -> None:
        """Process new feed records. If ``snapshot`` is set, also write the result to that new folder as Parquet."""
        result_df = live_table.catch_up(
            read_feed(
                self.spark, feed, schema, self.spark.sparkContext.defaultParallelism
            )
        )
        if snapshot:
            result_df.write.parquet(snapshot)

    def _mirror(
        self, mirror: FolderMirror, captures: str, changes: str, snapshot: str | None
    ) -> None:
        if not mirror.is_loaded():
            mirror.load(self._files(captures))
        self._follow(mirror, changes, snapshot, schemas.CAPTURE_CHANGES)
        write_rejects(mirror.rejected(), f"{mirror.location}/rejected.csv")

    def watch(self, captures: str, table: str, snapshot: str | None = None) -> None:
        """Append a flow row for each capture that has arrived since the last run."""
        live_table = ArrivingFlows(
            self.spark, table, self._classes(captures), self.settings
        )
        arrivals_path = f"{table}/arrivals"
        announce_new_files(self.spark, captures, arrivals_path)
        self._follow(live_table, arrivals_path, snapshot, schemas.FILE_LISTING)
        write_rejects(live_table.rejected(), f"{table}/rejected.csv")

    def mirror_flows(
        self, captures: str, changes: str, table: str, snapshot: str | None = None
    ) -> None:
        """Sync a flow table with a capture folder using a change feed of uploads and deletions."""
        mirror = FlowMirror(self.spark, table, self._classes(captures), self.settings)
        self._mirror(mirror, captures, changes, snapshot)

    def mirror_class_summary(
        self, captures: str, changes: str, table: str, snapshot: str | None = None
    ) -> None:
        """Sync the class summary with a capture folder using a change feed of uploads and deletions."""
        mirror = LiveClassSummary(
            self.spark, table, self._classes(captures), self.settings
        )
        self._mirror(mirror, captures, changes, snapshot)

    def follow_flows(self, feed: str, table: str, snapshot: str | None = None) -> None:
        """Incrementally update the flow table from a packet feed."""
        self._follow(
            LiveFlows(self.spark, table, self._classes(), self.settings), feed, snapshot
        )

    def follow_tls_mix(
        self, feed: str, table: str, snapshot: str | None = None
    ) -> None:
        """Incrementally update the TLS report from a packet feed."""
        self._follow(LiveTlsMix(self.spark, table, self.settings), feed, snapshot)

    def follow_samples(
        self, feed: str, table: str, snapshot: str | None = None
    ) -> None:
        """Write samples for the new packets in a feed."""
        live_table = LiveSamples(self.spark, table, self._classes(), self.settings)
        self._follow(live_table, feed, snapshot)
        write_rejects(live_table.unlabelled_paths(), f"{table}/unlabelled.csv")

    def follow_size_histogram(
        self, feed: str, table: str, snapshot: str | None = None
    ) -> None:
        """Incrementally update each class's packet size histogram from a packet feed."""
        self._follow(
            LiveSizeHistogram(self.spark, table, self._classes(), self.settings),
            feed,
            snapshot,
        )

    def follow_traffic(
        self, feed: str, table: str, snapshot: str | None = None
    ) -> None:
        """Incrementally update each class's traffic windows from a packet feed."""
        self._follow(
            LiveTraffic(self.spark, table, self._classes(), self.settings),
            feed,
            snapshot,
        )

    def follow_sessions(
        self, feed: str, table: str, snapshot: str | None = None
    ) -> None:
        """Incrementally update each connection's sessions from a packet feed."""
        self._follow(LiveSessions(self.spark, table, self.settings), feed, snapshot)

    def query(self, name: str, tables: str, output: str) -> None:
        """Run a predefined query on a folder of Parquet tables, and write the result as Parquet."""
        find_query(name)(self.spark, tables).write.parquet(output)
