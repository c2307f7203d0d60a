"""The all-inputs barrier of dataset-triggered consumers.

A consumer needs a set of datasets.  Taking update events in event-id order,
each event for a needed dataset joins the consumer's pending set; when the set
holds every needed dataset the consumer fires at that event and the set
empties.  One update is never enough for a two-dataset consumer; A A B fires
once; A B B A fires twice.

A consumer's history is cut into blocks of event ids that are replayed side by
side.  Whatever is pending when a block begins, the round is completed by the
first event of some dataset in the block, and all that follows depends on that
event alone.  So a block is summed up by one row for each of its datasets, these
rows are chained in order, and then each block is replayed from its true start.

Most consumers have few events in a block, so there are about as many blocks as
events.  A task therefore reads its blocks one after another from sorted rows,
and no block costs a call of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One task replays at most so many events of a consumer at a time.
BLOCK_EVENTS = 1 << 16
SUMMARY = ("consumer string, block long, needed long, dataset string, first_event long, fired long, pending array<string>, "
           "opened long")
START = "consumer string, block long, finished boolean, rounds long, pending array<string>, opened long"
ROUNDS = "consumer string, round long, opened_event_id long, fired_event_id long"
ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
# Rows that a task returns at a time.
BATCH_ROWS = 10_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as shuffles have partitions.

    Replaying takes time even where rows are small, so they must not be gathered in the few tasks that would hold their bytes.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def required_datasets(subscriptions: DataFrame) -> DataFrame:
    """Distinct (consumer, dataset)."""
    return subscriptions.select("consumer", "dataset").distinct()


def relevant_events(events: DataFrame, required: DataFrame) -> DataFrame:
    """(consumer, needed, event_id, dataset, block) for events of a dataset the consumer needs."""
    needed = required.groupBy("consumer").agg(F.count("*").alias("needed"))
    return (events.select("event_id", "dataset").join(required.join(needed, "consumer"), "dataset")
            .select("consumer", "needed", "event_id", "dataset", F.floor(F.col("event_id") / BLOCK_EVENTS).alias("block")))


def replay(events: list[tuple[int, str]], needed: int, pending: set[str], opened: int | None) -> tuple[list, set, int | None]:
    """The firings as (opened, fired) event ids, and what is pending after the events and since when."""
    fired = []
    for event, dataset in events:
        if not pending:
            opened = event
        pending.add(dataset)
        if len(pending) == needed:
            fired.append((opened, event))
            pending = set()
    return fired, pending, opened if pending else None


def map_runs(rows: DataFrame, keys: list[str], order: str, each: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """What ``each`` returns for the rows of every value of ``keys``, which it gets as tuples by ascending ``order``, null first."""
    places = [rows.columns.index(key) for key in keys]
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    types = [ARROW_TYPES[kind] for kind in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (row for _, own in groupby(every, itemgetter(*places)) for row in each(own))
        while some := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), types)], names=names)

    return spread(rows, *keys).sortWithinPartitions(*keys, order).mapInArrow(run, schema)


def summarise(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For the first event of each dataset in a block, what follows in the block if a round is completed there."""
    rows = list(rows)
    consumer, needed, _, _, block = rows[0]
    events = [(event, dataset) for _, _, event, dataset, _ in rows]
    firsts: dict[str, int] = {}
    for place, (_, dataset) in enumerate(events):
        firsts.setdefault(dataset, place)
    for dataset, place in firsts.items():
        fired, pending, opened = replay(events[place + 1:], needed, set(), None)
        yield consumer, block, needed, dataset, events[place][0], len(fired), sorted(pending), opened


def chain(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The state in which each block of one consumer begins, and at last the state after all of them.

    A row without a block holds the state at first, if there is any.
    """
    rounds, pending, opened, last = 0, set(), None, -1
    for (consumer, block), own in groupby(rows, itemgetter(0, 1)):
        own = [row[2:] for row in own]
        if block is None:
            _, _, _, rounds, pending, opened = own[0]
            pending = set(pending)
            continue
        yield consumer, block, False, rounds, sorted(pending), opened
        last, needed = block, own[0][0]
        opened = opened if pending else min(first for _, _, first, *_ in own)
        missing = [row for row in own if row[1] not in pending]
        if len(pending) + len(missing) < needed:
            pending |= {dataset for _, dataset, *_ in missing}
        else:
            _, _, _, fired, after, opened = max(missing, key=itemgetter(2))
            rounds, pending = rounds + 1 + fired, set(after)
    yield consumer, last + 1, True, rounds, sorted(pending), opened


def firings(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The rounds that are completed in one block, whose first row is the state in which it begins."""
    consumer, _, _, _, _, rounds, pending, opened = next(rows)
    events = list(rows)
    fired, _, _ = replay([(event, dataset) for _, _, event, dataset, *_ in events], events[0][1], set(pending), opened)
    for number, (opened, event) in enumerate(fired, rounds + 1):
        yield consumer, number, opened, event


def block_starts(relevant: DataFrame, before: DataFrame) -> DataFrame:
    """The state at the beginning of every block and, marked ``finished``, after each consumer's last event.

    ``before`` has the finished states of the events before these.
    """
    summaries = map_runs(relevant, ["consumer", "block"], "event_id", summarise, SUMMARY)
    known = before.select("consumer", F.col("rounds").alias("fired"), "pending", "opened")
    return map_runs(summaries.unionByName(known, allowMissingColumns=True), ["consumer"], "block", chain, START)


def rounds_of_blocks(relevant: DataFrame, starts: DataFrame) -> DataFrame:
    """(consumer, round, opened_event_id, fired_event_id) for every firing."""
    begun = starts.where("NOT finished").drop("finished")
    return map_runs(relevant.unionByName(begun, allowMissingColumns=True), ["consumer", "block"], "event_id", firings, ROUNDS)


def barrier_rounds(events: DataFrame, subscriptions: DataFrame) -> dict[str, DataFrame]:
    """Run the barrier over a stored event log.

    Returns ``rounds`` (consumer, round, opened_event_id, fired_event_id) for
    every firing, and ``pending`` (consumer, updated, required) after the last
    event, for every subscribed consumer.
    """
    required = required_datasets(subscriptions)
    relevant = relevant_events(events, required)
    starts = block_starts(relevant, events.sparkSession.createDataFrame([], START))
    waiting = starts.where("finished").select("consumer", F.size("pending").cast("long").alias("updated"))
    pending = (required.groupBy("consumer").agg(F.count("*").alias("required")).join(waiting, "consumer", "left")
               .select("consumer", F.coalesce("updated", F.lit(0)).cast("long").alias("updated"), "required"))
    return {"rounds": rounds_of_blocks(relevant, starts), "pending": pending}


cloudpickle.register_pickle_by_value(sys.modules[__name__])
