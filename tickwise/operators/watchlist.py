"""The watchlist: add and remove commands reduced to state and validity intervals.

Commands apply per symbol in (received_at, command_id) order. Adding a watched
symbol and removing an unwatched one change nothing, so the state before a
command is simply the action of the symbol's previous command. An add is
effective when the previous command was not an add; a remove is effective when
it was. Effective commands alternate, and each effective add opens an interval
that the next effective remove closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.sequence import neighbours

ADD, REMOVE = "POST", "DELETE"
COMMAND_ORDER = ("received_at", "command_id")


def clean_commands(commands: DataFrame) -> DataFrame:
    """Each command_id once, with a status: accepted add/remove commands, or the
    reason a command is rejected or ignored.

    Columns: command_id, received_at, method, symbol, status, reason.
    """
    c = commands.dropDuplicates(["command_id"])
    reason = (
        F.when(~F.col("method").isin(ADD, REMOVE), F.lit("ignored_method"))
        .when(F.col("symbol").isNull() | (F.length("symbol") == 0), F.lit("empty_symbol"))
    )
    return c.select(
        "command_id", "received_at", "method", "symbol",
        F.when(reason.isNull(), F.lit(200)).when(
            reason == "empty_symbol", F.lit(400)
        ).alias("status"),
        reason.alias("reason"),
    )


def rejected_commands(commands: DataFrame) -> DataFrame:
    """Commands that change nothing because they are malformed, with the reason."""
    return clean_commands(commands).where(F.col("reason").isNotNull())


def _accepted(commands: DataFrame) -> DataFrame:
    return clean_commands(commands).where(F.col("reason").isNull()).drop("status", "reason")


def transitions(commands: DataFrame, bucket: str = "1 day") -> DataFrame:
    """The effective commands: adds that open and removes that close an interval.

    Columns: symbol, received_at, command_id, method, k (0-based index of the
    transition within the symbol), next (received_at and command_id of the symbol's next
    transition, or null). Commands are compared per time bucket, so a symbol with a very
    long command log is never held by a single task.
    """
    cut = F.date_trunc(_trunc_unit(bucket), F.col("received_at"))
    told = neighbours(_accepted(commands), ["symbol"], COMMAND_ORDER, cut, F.col("method"), before="_before")
    effective = told.where(F.col("method") != F.coalesce("_before", F.lit(REMOVE))).drop("_before")
    return neighbours(effective, ["symbol"], COMMAND_ORDER, cut, F.struct(*COMMAND_ORDER), after="next", position="k")


def _trunc_unit(bucket: str) -> str:
    unit = bucket.split()[-1].rstrip("s").lower()
    return {"minute": "minute", "hour": "hour", "day": "day", "week": "week"}.get(unit, "day")


def watch_intervals(commands: DataFrame) -> DataFrame:
    """Validity intervals per symbol: valid_from (an effective add), valid_to (the
    next effective remove, or null). Columns: symbol, interval_no, valid_from, valid_to.
    """
    return transitions(commands).where(F.col("method") == ADD).select(
        "symbol",
        (F.floor(F.col("k") / F.lit(2)) + F.lit(1)).cast("int").alias("interval_no"),
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
    )


def watchlist_state(commands: DataFrame) -> DataFrame:
    """Symbols watched after the last command, with ``since``: the time of the add
    that opened the current interval. Columns: symbol, since."""
    return (
        watch_intervals(commands)
        .where(F.col("valid_to").isNull())
        .select("symbol", F.col("valid_from").alias("since"))
    )


def last_removals(commands: DataFrame) -> DataFrame:
    """Per symbol, removed_at: the time of its last effective remove."""
    t = transitions(commands)
    return t.where(F.col("method") == REMOVE).groupBy("symbol").agg(
        F.max("received_at").alias("removed_at")
    )


def deciding_commands(commands: DataFrame) -> DataFrame:
    """The commands that can still matter to a symbol's state and last removal.

    These are the symbol's last add before its last remove, and all later ones. Whatever
    command arrives late, ``watchlist_state`` and ``last_removals`` give the same for these as
    for all commands. Columns: command_id, received_at, method, symbol.
    """
    told, at = _accepted(commands), F.struct(*COMMAND_ORDER)
    removed = told.where(F.col("method") == REMOVE).groupBy("symbol").agg(F.max(at).alias("_removed"))
    adds = told.where(F.col("method") == ADD).join(removed, "symbol").where(at < F.col("_removed"))
    since = adds.groupBy("symbol").agg(F.max(at).alias("_since"))
    kept = told.join(since, "symbol", "left").where(F.col("_since").isNull() | (at >= F.col("_since")))
    return kept.select("command_id", "received_at", "method", "symbol")


def gate(ticks: DataFrame, intervals: DataFrame, ts: str = "ts", bucket: str = "1 day") -> DataFrame:
    """Rows of ``ticks`` whose symbol has an interval with valid_from <= ts and
    (valid_to is null or ts < valid_to). Each row once, unchanged.

    A symbol's intervals do not overlap, so a tick matches at most one of them.
    Closed intervals are cut at ``bucket`` boundaries and joined on
    (symbol, bucket), so a tick meets only the intervals of its own symbol and
    bucket; the open interval (at most one per symbol) is joined on symbol. Both
    sides are small and broadcast when their size is proven; ticks are never
    shuffled for the gate.
    """
    unit = _trunc_unit(bucket)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    cols = ticks.columns
    t = ticks.withColumn("_bucket", F.date_trunc(unit, F.col(ts)))
    open_iv = intervals.where(F.col("valid_to").isNull()).select(
        F.col("symbol").alias("_os"), F.col("valid_from").alias("_open_from")
    )
    closed = intervals.where(F.col("valid_to").isNotNull()).select(
        F.col("symbol").alias("_cs"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.explode(
            F.sequence(
                F.date_trunc(unit, F.col("valid_from")),
                F.date_trunc(unit, F.col("valid_to")),
                step,
            )
        ).alias("_cb"),
    )
    t = t.join(open_iv, t["symbol"] == F.col("_os"), "left")
    t = t.join(
        closed,
        (F.col("symbol") == F.col("_cs"))
        & (F.col("_bucket") == F.col("_cb"))
        & (F.col(ts) >= F.col("_from"))
        & (F.col(ts) < F.col("_to")),
        "left",
    )
    kept = (F.col("_open_from").isNotNull() & (F.col(ts) >= F.col("_open_from"))) | F.col(
        "_from"
    ).isNotNull()
    return t.where(kept).select(*cols)


def responses(commands: DataFrame, bucket: str = "1 day") -> DataFrame:
    """The producer's answer to each POST or DELETE: status 400 with null results for
    an empty symbol, else status 200 with the watched set after the command.

    A symbol is in the set after command c when one of its intervals opened at or
    before c and had not closed by c, in (received_at, command_id) order. Intervals
    are cut into ``bucket`` pieces and joined with commands on the bucket, so each
    command meets only the intervals alive in its bucket.
    Columns: command_id, method, symbol, status, results.
    """
    unit = _trunc_unit(bucket)
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    cleaned = clean_commands(commands).where(F.col("method").isin(ADD, REMOVE))
    key = F.struct(*COMMAND_ORDER)
    iv = transitions(commands).where(F.col("method") == ADD).select("symbol", key.alias("_from"), F.col("next").alias("_to"))
    horizon = cleaned.agg(F.max("received_at")).collect()[0][0]
    end = F.coalesce(F.col("_to.received_at"), F.lit(horizon).cast("timestamp"))
    iv = iv.select(
        F.col("symbol").alias("_sym"), "_from", "_to",
        F.explode(
            F.sequence(F.date_trunc(unit, F.col("_from.received_at")), F.date_trunc(unit, end), step)
        ).alias("_bucket"),
    )
    ok = cleaned.where(F.col("status") == 200).select(
        "command_id", key.alias("_key"), F.date_trunc(unit, F.col("received_at")).alias("_bucket")
    )
    alive = ok.join(
        iv,
        (ok["_bucket"] == iv["_bucket"])
        & (F.col("_from") <= F.col("_key"))
        & (F.col("_to").isNull() | (F.col("_key") < F.col("_to"))),
        "left",
    )
    sets = alive.groupBy("command_id").agg(
        F.coalesce(F.collect_set("_sym"), F.array().cast("array<string>")).alias("results")
    )
    return cleaned.join(sets, "command_id", "left").select(
        "command_id", "method", "symbol", F.col("status").cast("int").alias("status"),
        F.when(F.col("status") == 200, F.coalesce(F.col("results"), F.array().cast("array<string>"))).alias("results"),
    )
