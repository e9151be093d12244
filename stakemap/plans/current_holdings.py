"""The current holdings table and the jobs that merge updates into it."""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, trunc, xxhash64

from stakemap.functions.values import to_utc_date
from stakemap.operators import changes, live_reports
from stakemap.operators.cleaning import clean
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.joins import union_by_name
from stakemap.operators.live_reports import LiveReport
from stakemap.operators.running_sums import (
    aggregate_sum_terms,
    merge_terms,
    to_sum_terms,
)
from stakemap.schemas import ATTRIBUTE_COLUMNS
from stakemap.sources.folders import Folder
from stakemap.sources.growing import IncrementalTable
from stakemap.sources.store import (
    VersionedStore,
    Version,
    read_versions,
    run_concurrently,
)

BUCKET_ROWS = 100_000

_MAX_BUCKETS = 2**14
_MONTHLY_SCHEMA = (
    "batch_month date, country string, total_weight double, num_companies bigint"
)


class CurrentHoldings:
    """A table with one row per symbol, stored in ``<folder>/current`` and bucketed by symbol hash.

    The initial snapshot is written once. A merge stores only the latest update per symbol, and its
    reports read only the affected buckets. The previous version stays readable during a merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = VersionedStore(spark, f"{folder}/current")

    @classmethod
    def start_from(
        cls,
        holdings: DataFrame,
        folder: str,
        columns: Sequence[str] = ATTRIBUTE_COLUMNS,
        bucket_rows: int = BUCKET_ROWS,
    ) -> "CurrentHoldings":
        """Open the table, initializing it from the first row per symbol if it does not exist."""
        table = cls(holdings.sparkSession, folder)
        if table.store.is_empty():
            table._buckets = min(
                math.ceil(holdings.count() / bucket_rows), _MAX_BUCKETS
            )
            draft = table.store.draft(tag="start")
            table._start.add(draft, get_first_row_per_symbol(holdings, *columns))
            Folder(draft.spark, draft.path).touch("buckets", b"%d" % table._buckets)
            draft.commit()
        return table

    @cached_property
    def first_version(self) -> Version:
        """The version containing the initial snapshot."""
        return self.store.latest(tag="start")

    @cached_property
    def _buckets(self) -> int:
        return int(Folder(self.store.spark, self.first_version.path).read("buckets"))

    def _bucket(self, *keys: str) -> Column | None:
        return pmod(xxhash64(*keys), lit(self._buckets)) if self._buckets > 1 else None

    @property
    def _start(self) -> IncrementalTable:
        return IncrementalTable(self.store, "start", partition=self._bucket("symbol"))

    @property
    def _changes(self) -> IncrementalTable:
        return IncrementalTable(
            self.store, "changes", changes.latest_changes, self._bucket("symbol")
        )

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Return the merged holdings with each row's latest ``update_id`` and ``changed_at``."""
        as_of = as_of or self.store.latest()
        initial_df = self._start.read(self.first_version)
        if not self._changes.is_in(as_of):
            return initial_df.selectExpr(
                "*", "bigint(NULL) AS update_id", "timestamp(NULL) changed_at"
            )
        return changes.apply_changes(initial_df, self._changes.read(as_of))

    def merge(
        self,
        updates: DataFrame,
        tag: str = "",
        reports: Sequence[LiveReport] = (),
        base: Version | None = None,
    ) -> Version:
        """Merge valid updates and write invalid ones, unmodified, to the ``quarantine`` table.

        Updates are applied on top of ``base``, which defaults to the latest version. Each report
        is published under its name in the same commit. The merge is idempotent.
        """
        base = base or self.store.latest()
        target_columns = self._start.read(self.first_version, parts=[]).columns
        valid_updates = changes.filter_valid_updates(clean(updates)).select(
            *[name for name in target_columns if name in updates.columns],
            "update_id",
            "changed_at",
            "op",
        )
        draft = self.store.draft(tag)
        write_changes = partial(
            self._changes.add_to, base if self._changes.is_in(base) else None, draft
        )
        write_quarantine = partial(
            draft.write, {"quarantine": changes.filter_invalid_updates(updates)}
        )
        affected_buckets, _ = run_concurrently(
            draft.spark, [partial(write_changes, valid_updates), write_quarantine]
        )
        for report in reports:
            self._report(
                report,
                self._moved(base, draft, valid_updates, affected_buckets),
                base,
                draft,
            )
        return draft.commit()

    def _moved(
        self,
        base: Version,
        draft: Version,
        valid_updates: DataFrame,
        buckets: list[str],
    ):
        """Return the row deltas (removals and additions) that the draft makes to the buckets."""
        new_changes = draft.spark.read.schema(valid_updates.schema).parquet(
            f"{draft.path}/changes"
        )
        new_changes = new_changes.select(*valid_updates.columns)
        has_changes = self._changes.is_in(base)
        prior_changes = (
            self._changes.pieces(base, buckets) if has_changes else new_changes.limit(0)
        )
        return changes.compute_row_deltas(
            self._start.read(self.first_version, buckets), prior_changes, new_changes
        )

    def _report(
        self, report: LiveReport, deltas: DataFrame, base: Version, draft: Version
    ) -> None:
        """Apply deltas to the report's running sums, or recompute them if ``base`` has none."""
        name = report.name
        group_keys = report.by
        values = report.values
        bucket = self._bucket(*group_keys) if report.shortlist else None
        terms = IncrementalTable(
            self.store, f"{name}_terms", partial(merge_terms, by=group_keys), bucket
        )
        has_state = terms.is_in(base)
        signed_rows = (
            deltas if has_state else self.read(draft).withColumn("sign", lit(1))
        )
        affected_buckets = terms.add_to(
            base if has_state else None,
            draft,
            to_sum_terms(signed_rows, group_keys, values),
        )
        sums = aggregate_sum_terms(
            terms.read(draft, affected_buckets), group_keys, [*values]
        )
        if bucket is not None:
            shortlists = [report.shortlist(sums.withColumn("bucket", bucket))]
            if has_state:
                is_unaffected = ~col("bucket").isin(*map(int, affected_buckets))
                shortlists.append(base.read(f"{name}_shortlist").where(is_unaffected))
            draft.write({f"{name}_shortlist": union_by_name(shortlists)})
            sums = draft.read(f"{name}_shortlist").drop("bucket")
        draft.write({name: report.finish(sums)})


def merge_by_month(holdings: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Merge updates in batches by arrival month and return the country summary after each batch.

    Months that are already merged are skipped. If a month's updates have changed, it is reprocessed
    from the preceding version, along with all later months.
    """
    table = CurrentHoldings.start_from(
        holdings, f"{folder}/monthly", ["country", "weight"]
    )
    updates_by_month = updates.groupBy(trunc(to_utc_date("received_at"), "month"))
    checksums = updates_by_month.agg(
        expr("sum(cast(xxhash64(update_id) AS decimal(38)))")
    )
    versions = [table.first_version]
    for month, checksum in sorted(checksums.collect()):
        tag = f"month{month:%Y%m}-after{versions[-1].number}-{int(checksum) % 2**64:x}"
        versions.append(
            next(table.store.versions(tag), None)
            or table.merge(
                updates.where(_arrival_month_predicate(month)),
                tag,
                [_build_monthly_report(month)],
                versions[-1],
            )
        )
    if len(versions) == 1:
        return holdings.sparkSession.createDataFrame([], _MONTHLY_SCHEMA)
    return read_versions(versions[1:], "country_summary")


def _build_monthly_report(month: date) -> LiveReport:
    report = live_reports.country_summary()
    batch_month = lit(month).alias("batch_month")
    return report._replace(
        finish=lambda sums: report.finish(sums).select(batch_month, "*")
    )


def _arrival_month_predicate(month: date) -> str:
    """Build a plain range filter on ``received_at`` so predicate pushdown can skip other months."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    return (
        f"received_at >= TIMESTAMP '{month} 00:00:00Z'"
        f" AND received_at < TIMESTAMP '{next_month} 00:00:00Z'"
    )
