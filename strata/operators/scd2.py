"""Type 2 slowly changing dimensions.

A dimension holds one row per version: the source columns, a surrogate key
shared by all versions of one business key, ``StartDate``, ``EndDate``
(NULL while open) and ``isActive``. A version is identified by
(surrogate key, StartDate), so joins to a dimension must filter ``isActive``.

``merge`` applies one load to the whole dimension:

* the load is cut at the high-water mark (the caller's back-dated mark, else
  the dimension's latest change stamp) and reduced to one row per key;
* new business keys get dense keys above the current maximum; only the business
  keys of the dimension are read for that;
* the active versions and the load meet in a single full outer join on the
  business key, and each joined row is expanded in place into its output
  versions (keep, close + reopen, or insert). The dimension is neither sorted nor
  stored on the way, so its rows go straight to whoever writes them;
* closed versions pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from strata.functions.stamps import SENTINEL_TS, ts_literal
from strata.operators.keys import assign_dense_keys, max_key
from strata.session import shared_dir

START, END, ACTIVE = "StartDate", "EndDate", "isActive"
NEW_KEY = "_new_key"


@dataclass(frozen=True)
class DimensionSpec:
    """What makes a dimension: its keys, tracked columns and change column."""

    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    change_column: str = "last_updated"
    table: str | None = None
    database: str = "gold"
    #: Stored as this many hash buckets of the business key (0: one versioned
    #: folder); an incremental load then rewrites only the buckets it touches.
    #: Worth it when loads change a small share of keys; writing buckets costs
    #: a shuffle by bucket.
    buckets: int = 0
    #: Columns about a person, who may ask for them to be erased.
    personal: tuple[str, ...] = ()

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.business_key)), F.lit(self.buckets)).cast("int")

    @property
    def version_columns(self) -> tuple[str, str, str, str]:
        return (self.surrogate_key, START, END, ACTIVE)


# -- schema -------------------------------------------------------------------
def dimension_schema(source_schema: StructType, spec: DimensionSpec) -> StructType:
    """Source columns followed by the surrogate key and the validity columns."""
    fields = [f for f in source_schema.fields if f.name not in spec.version_columns]
    return StructType(fields + [StructField(spec.surrogate_key, LongType()),
                                StructField(START, TimestampType()),
                                StructField(END, TimestampType()),
                                StructField(ACTIVE, BooleanType())])


def empty_template(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Zero rows with the final dimension schema (shared by first and later loads)."""
    return source.sparkSession.createDataFrame([], dimension_schema(source.schema, spec))


def validity_columns(df: DataFrame, run_ts) -> DataFrame:
    """Open a version on every row: StartDate = run_ts, EndDate NULL, active."""
    return df.withColumns({START: ts_literal(run_ts),
                           END: F.lit(None).cast("timestamp"),
                           ACTIVE: F.lit(True)})


def active_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col(ACTIVE))


def before_load(dim: DataFrame, run_ts) -> DataFrame:
    """The dimension as it stood just before the load of ``run_ts``: versions opened
    since are gone, and those closed since are open. Loads must have come in the
    order of their run times."""
    closed = F.coalesce(F.col(END) < ts_literal(run_ts), F.lit(False))
    return dim.where(F.col(START) < ts_literal(run_ts)).withColumns({END: F.when(closed, F.col(END)), ACTIVE: ~closed})


# -- comparisons ---------------------------------------------------------------
def changed(src: str, trg: str, tracked: Sequence[str]) -> Column:
    """True when any tracked column differs; NULL equals only NULL."""
    tests = [~F.col(f"{src}.{c}").eqNullSafe(F.col(f"{trg}.{c}")) for c in tracked]
    out = F.lit(False)
    for t in tests:
        out = out | t
    return out


def changed_plain(src: str, trg: str, tracked: Sequence[str]) -> Column:
    """Plain ``<>``: only a difference between two non-NULL values counts."""
    out = F.lit(False)
    for c in tracked:
        out = out | F.coalesce(F.col(f"{src}.{c}") != F.col(f"{trg}.{c}"), F.lit(False))
    return out


# -- lookups -------------------------------------------------------------------
def lookup(source: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each source row with the surrogate key and start of the active version of
    its business key (NULL when none). Closed versions never match."""
    act = active_versions(dim).select(F.col(spec.business_key),
                                      F.col(spec.surrogate_key),
                                      F.col(START).alias("target_start"))
    return source.join(act, spec.business_key, "left")


def split_new_existing(source: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Source rows flagged ``is_existing`` when an active version has their key."""
    keys = active_versions(dim).select(spec.business_key, F.lit(True).alias("is_existing"))
    return (source.join(keys, spec.business_key, "left")
            .withColumn("is_existing", F.coalesce(F.col("is_existing"), F.lit(False))))


def detect_changes(source: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per source key with an active version: ``changed`` (null-safe) and
    ``changed_plain`` (plain inequality)."""
    s = source.alias("s")
    t = active_versions(dim).alias("t")
    joined = s.join(t, F.col(f"s.{spec.business_key}") == F.col(f"t.{spec.business_key}"))
    return joined.select(F.col(f"s.{spec.business_key}").alias(spec.business_key),
                         changed("s", "t", spec.tracked).alias("changed"),
                         changed_plain("s", "t", spec.tracked).alias("changed_plain"))


# -- loads ---------------------------------------------------------------------
def _guard_keys(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    ok = F.col(spec.business_key).isNotNull()
    msg = f"NULL business key {spec.business_key} in a dimension load"
    return source.where(F.coalesce(F.assert_true(ok, msg), F.lit(True)))


def one_per_key(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Latest row per business key by change stamp; ties by the other columns,
    descending, NULLs last. Combined map-side like any aggregate."""
    others = [c for c in source.columns if c not in (spec.business_key, spec.change_column)]
    best = F.max(F.struct(F.col(spec.change_column), *[F.col(c) for c in others]))
    picked = source.groupBy(spec.business_key).agg(best.alias("_best"))
    return picked.select(*[F.col(spec.business_key) if c == spec.business_key
                           else F.col(f"_best.{c}").alias(c) for c in source.columns])


def initial_load(source: DataFrame, spec: DimensionSpec, run_ts, unique: bool = False) -> DataFrame:
    """Every source key becomes one active version keyed 1..n in key order.
    ``unique`` says the source already has one row per key."""
    src = _guard_keys(source, spec) if unique else one_per_key(_guard_keys(source, spec), spec)
    # Sorting by range reads its input twice: for the bounds, and for the rows.
    shared_dir(source.sparkSession)
    keyed = assign_dense_keys(src.checkpoint(), spec.business_key, spec.surrogate_key, base=0)
    out = validity_columns(keyed, run_ts)
    return out.select(*dimension_schema(source.schema, spec).fieldNames())


def target_stats(target: DataFrame, spec: DimensionSpec) -> tuple:
    """(latest change stamp, largest surrogate key) of a stored dimension."""
    row = target.agg(F.max(spec.change_column), F.max(spec.surrogate_key)).first()
    return row[0], row[1]


def _new_keys(source: DataFrame, target: DataFrame, spec: DimensionSpec, top: int,
              issued: DataFrame | None) -> DataFrame:
    """A surrogate key for each business key of a load that has no active version:
    the one ``issued`` to it, else the next above ``top``."""
    key, keys = spec.business_key, source.select(spec.business_key)
    known = active_versions(target).select(key).join(keys.hint("shuffle_hash"), key, "left_semi")
    keyed = assign_dense_keys(keys.join(known, key, "left_anti"), key, NEW_KEY, base=top)
    if issued is None:
        return keyed
    had = issued.select(key, F.col(spec.surrogate_key).alias("_issued"))
    return keyed.join(had, key, "left").select(key, F.coalesce("_issued", NEW_KEY).alias(NEW_KEY))


def merge(target: DataFrame, source: DataFrame, spec: DimensionSpec, run_ts,
          backdated_from=None, unique: bool = False, stats: tuple | None = None,
          issued: DataFrame | None = None) -> DataFrame:
    """The whole dimension after applying ``source`` at ``run_ts``.

    Per business key: source only -> new version with a new key; source not newer
    than the active version -> target kept; a tracked column differs -> the
    active version closes at ``run_ts`` and a version with the source values
    and the same key opens; equal -> target kept; target only -> kept.

    A stored column that the load lacks counts as unchanged: a new version takes
    the value of the one it replaces, a new key gets NULL. A column the target
    lacks is NULL in its versions and isn't compared.

    ``stats`` gives the whole dimension's (mark, largest key) when ``target``
    holds only part of it (the buckets a load touches). ``issued`` lists business
    keys with surrogate keys that they have already had and get again.
    """
    spark = source.sparkSession
    shared_dir(spark)
    latest, largest = stats if stats is not None else target_stats(target, spec)
    mark = backdated_from if backdated_from is not None else (latest or SENTINEL_TS)
    top = int(largest or 0)
    versioned = dimension_schema(source.schema, spec).fieldNames()
    data_columns = [c for c in versioned if c not in spec.version_columns]
    data_columns += [c for c in target.columns if c not in versioned]
    columns = data_columns + [c for c in versioned if c in spec.version_columns]
    added = {f.name: f.dataType for f in source.schema if f.name not in target.columns}

    fresh_rows = _guard_keys(source.where(F.col(spec.change_column) > ts_literal(mark)), spec)
    src = (fresh_rows if unique else one_per_key(fresh_rows, spec)).checkpoint(eager=True)
    src = src.join(_new_keys(src, target, spec, top, issued), spec.business_key, "left")
    # Hashing the load spares sorting the dimension.
    t, s = active_versions(target).alias("t"), src.hint("shuffle_hash").alias("s")
    joined = t.join(s, F.col(f"t.{spec.business_key}") == F.col(f"s.{spec.business_key}"), "full_outer")

    has_t = F.col(f"t.{spec.surrogate_key}").isNotNull()
    has_s = F.col(f"s.{spec.business_key}").isNotNull()
    older = F.col(f"s.{spec.change_column}") <= F.col(f"t.{spec.change_column}")
    differs = changed("s", "t", [c for c in spec.tracked if c in source.columns and c not in added])
    run = ts_literal(run_ts)
    no_end = F.lit(None).cast("timestamp")

    def version(side: str, key: Column, start: Column, end: Column, active: bool) -> Column:
        values = [F.lit(None).cast(added[c]).alias(c) if side == "t" and c in added
                  else F.col(f"{side if c in source.columns else 't'}.{c}").alias(c) for c in data_columns]
        return F.struct(*values, key.cast("bigint").alias(spec.surrogate_key), start.alias(START),
                        end.alias(END), F.lit(active).alias(ACTIVE))

    kept = version("t", F.col(f"t.{spec.surrogate_key}"), F.col(f"t.{START}"), F.col(f"t.{END}"), True)
    closed = version("t", F.col(f"t.{spec.surrogate_key}"), F.col(f"t.{START}"), run, False)
    reopened = version("s", F.col(f"t.{spec.surrogate_key}"), run, no_end, True)
    inserted = version("s", F.col(f"s.{NEW_KEY}"), run, no_end, True)
    outputs = (F.when(has_t & (~has_s | older | ~differs), F.array(kept))
               .when(has_t, F.array(closed, reopened))
               .otherwise(F.array(inserted)))
    history = target.where(~F.coalesce(F.col(ACTIVE), F.lit(False)))
    history = history.withColumns({c: F.lit(None).cast(kind) for c, kind in added.items()})
    return history.select(*columns).unionByName(joined.select(F.inline(outputs)).select(*columns))


def _newer(target: DataFrame, source: DataFrame, spec: DimensionSpec, backdated_from=None) -> DataFrame:
    """Source rows after the caller's mark, else the dimension's; none may lack its key."""
    mark = backdated_from if backdated_from is not None else (target_stats(target, spec)[0] or SENTINEL_TS)
    return _guard_keys(source.where(F.col(spec.change_column) > ts_literal(mark)), spec)


def expired_versions(target: DataFrame, source: DataFrame, spec: DimensionSpec, run_ts,
                     backdated_from=None) -> DataFrame:
    """The active versions a load would close because a tracked column changed."""
    src = one_per_key(_newer(target, source, spec, backdated_from), spec).alias("s")
    known = [c for c in spec.tracked if c in source.columns and c in target.columns]
    t, key, stamp = active_versions(target).alias("t"), spec.business_key, spec.change_column
    closing = (F.col(f"s.{key}") == F.col(f"t.{key}")) & (F.col(f"s.{stamp}") > F.col(f"t.{stamp}")) & changed("s", "t", known)
    return t.join(src, closing, "left_semi").withColumns({END: ts_literal(run_ts), ACTIVE: F.lit(False)})


def inserted_versions(target: DataFrame, source: DataFrame, spec: DimensionSpec, run_ts,
                      backdated_from=None) -> DataFrame:
    """Versions a load opens for business keys the dimension has never seen."""
    src = one_per_key(_newer(target, source, spec, backdated_from), spec)
    new = src.join(active_versions(target).select(spec.business_key), spec.business_key, "left_anti")
    keyed = assign_dense_keys(new, spec.business_key, spec.surrogate_key, base=max_key(target, spec.surrogate_key))
    missing = {c: F.lit(None).cast(kind) for c, kind in target.dtypes if c not in source.columns and c not in spec.version_columns}
    return validity_columns(keyed, run_ts).withColumns(missing).select(
        *target.columns, *[c for c in source.columns if c not in target.columns])


__all__ = ["DimensionSpec", "START", "END", "ACTIVE", "dimension_schema", "empty_template",
           "validity_columns", "active_versions", "before_load", "changed", "changed_plain", "lookup",
           "split_new_existing", "detect_changes", "one_per_key", "initial_load", "merge",
           "expired_versions", "inserted_versions", "max_key"]
