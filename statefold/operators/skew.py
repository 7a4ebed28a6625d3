"""Many-to-one joins whose probe side may have very hot keys.

A handful of keys (chain places, one big state) can hold a large share of
rows. A plain shuffle join sends every row of such a key to one task. Here
keys above ``hot_rows`` on the probe side are split across ``salts``
sub-keys, and only the lookup rows of those hot keys are replicated. Keys
below the threshold join exactly as before, so results never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

DEFAULT_HOT_ROWS = 200_000
DEFAULT_SALTS = 32
# Each hot key holds more than ``hot_rows`` probe rows, so there are few of
# them; the hot-key set is broadcast only while its counted size stays under
# this bound. Above it the probe is tagged through a shuffle join, which
# adaptive execution's skew handling can split.
HOT_KEYS_BROADCAST_MAX = 1_000_000


def salted_lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    salts: int = DEFAULT_SALTS,
    materialize_probe: bool = True,
) -> DataFrame:
    """Join ``probe`` to ``lookup`` (at most one row per ``key``) on ``key``.

    ``salt_by`` are probe columns hashed to spread a hot key's rows; they
    should identify a probe row (for example query_id and rank). The probe
    is read twice (to count keys, then to join), so by default it is
    checkpointed first and its upstream work runs once; pass a narrow probe.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_lookup_join supports inner and left joins")
    if materialize_probe:
        probe = checkpointed(probe)
    hot = (
        probe.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col(key).isNotNull() & (F.col("_rows") > hot_rows))
        .select(key, F.lit(True).alias("_hot"))
    )
    # Tagging the probe must not shuffle it by key, or every row of a hot key
    # would land in one task before the salt spreads them.
    hot_side = F.broadcast(hot) if hot.count() <= HOT_KEYS_BROADCAST_MAX else hot
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts)) if salt_by else F.lit(0)
    probe_salted = probe.join(hot_side, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    lookup_salted = lookup.join(hot_side, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return probe_salted.join(lookup_salted, [key, "_salt"], how).drop("_salt")
