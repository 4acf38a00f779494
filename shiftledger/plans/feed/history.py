"""Point-in-time view of the database as of each request in a feed."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from shiftledger.model.requests import CREATOR_KIND_BY_ID, RequestKind
from shiftledger.model.spec import TableSpec
from shiftledger.model.tables import JOB_ORDER, REQUEST_OUTCOME, TABLES
from shiftledger.operators.gate import is_successful
from shiftledger.operators.sequences import as_of_join_by_position
from shiftledger.plans.feed.references import referred_keys, resolve, with_references
from shiftledger.plans.orders.amendments import AMENDABLE_COLUMNS
from shiftledger.sources import Database


class FeedHistory(Database):
    """A stored database overlaid with the requests that insert, update and delete its rows.

    `attach` and `mark_stored` do point-in-time lookups as of each request, so the standard
    validators can process all requests of one kind in a batch. The stored tables are not modified.
    """

    def __init__(
        self,
        stored: Database,
        requests_df: DataFrame,
        outcomes: DataFrame | None = None,
    ) -> None:
        """`outcomes` holds the results of earlier requests and defaults to the stored outcomes."""
        super().__init__(stored.spark, stored.folders)
        self.stored = stored
        self._calls = requests_df
        self._outcomes = (
            stored.or_empty(REQUEST_OUTCOME.name) if outcomes is None else outcomes
        )
        self._inserts: dict[str, DataFrame] = {}
        self._amendments: DataFrame | None = None
        self._deletions: DataFrame | None = None

    def calls(self, kind: RequestKind) -> DataFrame:
        """Return the requests of one kind, with references resolved to the ids generated so far."""
        df = with_references(self._calls, kind)
        for key in referred_keys(kind):
            id_mapping = self._earlier_receipts(key)
            if (table := CREATOR_KIND_BY_ID[key].table.name) in self._inserts:
                id_mapping = id_mapping.union(
                    self._inserts[table].select("request_id", key)
                )
            df = resolve(df, key, id_mapping)
        return df

    def highest_id(self, name: str) -> int:
        """Return the max id before this batch. Ids of created, then deleted orders aren't reused."""
        max_stored_id = self.stored.highest_id(name)
        if name != JOB_ORDER.name:
            return max_stored_id
        created_ids = self._earlier_receipts(JOB_ORDER.key)
        return created_ids.agg(
            greatest(F.max("created_id"), lit(max_stored_id))
        ).first()[0]

    def last_serial(self, name: str, number_column: str) -> int:
        """Return the highest serial number before this batch."""
        return self.stored.last_serial(name, number_column)

    def with_inserts(self, spec: TableSpec, results: DataFrame) -> FeedHistory:
        """Return a copy that includes the rows inserted into a table by successful requests."""
        history = copy(self)
        history._inserts = {**self._inserts, spec.name: results.filter(is_successful())}
        return history

    def with_amendments(self, results: DataFrame) -> FeedHistory:
        """Return a copy that includes the successful order amendments."""
        history = copy(self)
        history._amendments = results.filter(is_successful())
        return history

    def with_deletions(self, deletions: DataFrame) -> FeedHistory:
        """Return a copy in which each `order_id` is deleted after its paired `request_id`."""
        history = copy(self)
        history._deletions = deletions
        return history

    def attach(self, df: DataFrame, table: str, /, **columns: str) -> DataFrame:
        """Add columns from the row of `table` that each request refers to, as of that request."""
        key = TABLES[table].key
        parents = self._lifetimes(
            table, [key, *(f"{c} AS {name}" for name, c in columns.items())]
        )
        value_exprs = {name: name for name in columns}
        requests = df
        if table == JOB_ORDER.name and self._amendments is not None:
            amendable = {
                name: column
                for name, column in columns.items()
                if column in AMENDABLE_COLUMNS
            }
            if amendable:
                requests = as_of_join_by_position(
                    df, self._amended(amendable), [key], "request_id"
                )
                value_exprs |= {
                    name: f"coalesce(_amended_{name}, {name})" for name in amendable
                }
        is_absent = "_created_by > request_id OR _deleted_by < request_id"
        as_of_exprs = (
            f"IF({is_absent}, NULL, {expr}) AS {name}"
            for name, expr in value_exprs.items()
        )
        return requests.join(parents, key, "left").selectExpr(*df.columns, *as_of_exprs)

    def mark_stored(self, df: DataFrame, table: str, flag: str) -> DataFrame:
        """Add `flag`, which is true if the referenced row of `table` exists as of each request."""
        key = TABLES[table].key
        flagged = self.stored.mark_stored(df, table, flag)
        exists_expr = flag
        if table in self._inserts:
            inserted = self._inserts[table].selectExpr(key, "request_id AS _created_by")
            flagged = flagged.join(inserted, key, "left")
            exists_expr += " OR _created_by < request_id"
        flag_expr = f"({exists_expr}) IS TRUE AND (_deleted_by < request_id) IS NOT TRUE AS {flag}"
        return self._with_deleted_by(flagged, table).selectExpr(*df.columns, flag_expr)

    def _earlier_receipts(self, key: str) -> DataFrame:
        creations = self._outcomes.filter(
            f"kind = '{CREATOR_KIND_BY_ID[key].name}' AND created_id IS NOT NULL"
        )
        return creations.select("request_id", "created_id")

    def _lifetimes(self, table: str, columns: list[str]) -> DataFrame:
        df = self.stored[table].selectExpr(*columns, "bigint(NULL) AS _created_by")
        if table in self._inserts:
            df = df.union(self._inserts[table].selectExpr(*columns, "request_id"))
        return self._with_deleted_by(df, table)

    def _with_deleted_by(self, df: DataFrame, table: str) -> DataFrame:
        if table != JOB_ORDER.name or self._deletions is None:
            return df.selectExpr("*", "bigint(NULL) AS _deleted_by")
        deletions = self._deletions.selectExpr("order_id", "request_id AS _deleted_by")
        return df.join(deletions, "order_id", "left")

    def _amended(self, columns: Mapping[str, str]) -> DataFrame:
        value_exprs = (
            f"{column} AS _amended_{name}" for name, column in columns.items()
        )
        return self._amendments.selectExpr("order_id", "request_id", *value_exprs)
