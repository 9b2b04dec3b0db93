"""Incremental updates that recompute only the affected rows of a large silver table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.parsing import read_date, read_instant
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.sieve import Sieve
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class PatchSpec:
    """Maps the rows of a silver table to their source records in the bronze log.

    ``key`` maps each silver key column to its log column, and ``typed`` holds parsers for the log
    columns that need conversion. ``named`` lists the entity type of each dimension input, from
    which ``<entity>_name`` is looked up on the join keys ``budget_id`` and ``<entity>_id``.
    """

    key: Mapping[str, str]
    typed: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    named: Sequence[str] = ()

    def apply(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        transform: Callable[..., DataFrame],
        log: DataFrame,
        *dimensions: DataFrame,
    ) -> DataFrame:
        """Compute ``transform(log, *dimensions)`` incrementally from its previous output.

        ``changes_df`` holds the versions appended to the log since ``existing_df`` was built. Only
        those records, and records with a stale dimension name, are recomputed.
        """
        silver_keys = list(self.key)
        log_keys = [self.typed.get(name, col)(name) for name in self.key.values()]
        affected_key_dfs = [changes_df.select(*log_keys).toDF(*silver_keys)]
        if self.named:
            affected_key_dfs.append(
                self._misnamed(existing_df, dimensions).select(*silver_keys)
            )
        key_filter = Sieve(
            materialize(Sieve.of(union_all(affected_key_dfs), silver_keys).words)
        )
        recomputed_df = transform(key_filter.passing(log, log_keys), *dimensions)
        return recomputed_df.unionByName(key_filter.held_back(existing_df, silver_keys))

    def _misnamed(self, df: DataFrame, dimensions: Sequence[DataFrame]) -> DataFrame:
        """Find all rows with an (id, name) pair not in the dimensions; false positives may occur."""

        def hash_id_and_name(entity: str) -> Column:
            key_hash = xxhash64(lit(entity), "budget_id", f"{entity}_id").alias(
                "_owner"
            )
            hashes = struct(key_hash, xxhash64(f"{entity}_name").alias("_name"))
            return when(isnotnull(f"{entity}_id"), hashes)

        def explode_hashes(*entities: str) -> Column:
            return inline(array(*map(hash_id_and_name, entities)))

        hashes_df = df.select(*self.key, explode_hashes(*self.named)).filter(
            "_owner IS NOT NULL"
        )
        valid_df = union_all(
            dim.select(explode_hashes(entity))
            for entity, dim in zip(self.named, dimensions, strict=True)
        )
        stale_df = hashes_df.select(*valid_df.columns).distinct().exceptAll(valid_df)
        return Sieve.of(stale_df, ["_owner"]).passing(hashes_df, ["_owner"])


_BUDGET_KEY_MAPPING = {"budget_id": "_budget_id"}

PATCH_SPECS = {
    "silver_transactions": PatchSpec(
        _BUDGET_KEY_MAPPING | {"transaction_id": "id"},
        named=("account", "payee", "category"),
    ),
    "silver_category_months": PatchSpec(
        _BUDGET_KEY_MAPPING | {"month": "_month", "category_id": "id"},
        typed={"_month": read_date},
        named=("category_group",),
    ),
    "silver_sensor_states": PatchSpec(
        {"entity_id": "entity_id", "last_updated_at": "last_updated"},
        typed={"last_updated": read_instant},
    ),
    "silver_payees": PatchSpec(_BUDGET_KEY_MAPPING | {"payee_id": "id"}),
    "silver_invoices": PatchSpec({"invoice_id": "Id"}),
    "silver_payments": PatchSpec({"payment_id": "Id"}),
}
