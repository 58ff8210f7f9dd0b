"""What businesses have in common, for the pairs of them that requests look up.

Businesses are numbers here, 0 being the most rated one, and a pair belongs to
the part of its less rated business.  Each user's ratings are dealt out to the
parts of their businesses, once for each part and only as far as pairs there can
need them, packed into few bytes.  A part counts its pairs and answers the requests of its users in the
same task, so neither pairs nor candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs listed at a time within a task.
LISTED = 1 << 20
#: Ratings dealt out at a time, counted once for each part that sees them.
DEALT_AT_ONCE = 1 << 22
#: Rows handed back to Spark at a time.
ROWS_AT_ONCE = 1 << 17
SUMS = ["sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy"]

#: What a part gets to see of some users, packed into one value.
DEALT_COLUMNS = {
    "seen": np.int32,
    "numbers": np.int32,
    "stars": np.float64,
    "copies": np.int32,
    "askers": np.int32,
    "requests": np.int64,
    "own": np.int32,
    "weights": np.int64,
}
DEALT = "part int, packed binary"
FOUND = "_request long, _own int, _number int, rating double, mean_weight long, n long, " + ", ".join(
    f"{name} double" for name in SUMS
)


def _part(number: np.ndarray, parts: int) -> np.ndarray:
    """The part of a business; neighbours in popularity go to different ones."""
    return (number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length says."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _flat(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The length of each list (0 if null) and all their values."""
    return column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), column.flatten()


def _packed(columns: Iterable[np.ndarray]) -> bytes:
    """The ``DEALT_COLUMNS`` of a part, compressed.

    Numbers ascend for each user, so their steps are small, and bytes of the
    same place are alike; both make them several times shorter.
    """
    parts = [column.astype(kind) for column, kind in zip(columns, DEALT_COLUMNS.values())]
    lengths = np.array([len(column) for column in parts], np.int64)
    parts[1] = np.diff(parts[1], prepend=np.int32(0))
    planes = [column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes() for column in parts]
    whole = b"".join([lengths.tobytes(), *planes])
    return len(whole).to_bytes(8, "little") + pa.compress(whole, "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer) -> dict[str, np.ndarray]:
    size = int.from_bytes(packed[:8].to_pybytes(), "little")
    whole = np.frombuffer(pa.decompress(packed[8:], size, "zstd"), np.uint8)
    head = 8 * len(DEALT_COLUMNS)
    columns, at = {}, head
    for (name, kind), length in zip(DEALT_COLUMNS.items(), whole[:head].view(np.int64).tolist()):
        width = np.dtype(kind).itemsize
        planes = whole[at : at + length * width].reshape(width, length)
        columns[name] = np.ascontiguousarray(planes.T).view(kind).reshape(length)
        at += length * width
    columns["numbers"] = np.cumsum(columns["numbers"], dtype=np.int32)
    return columns


def _bounded(batch: pa.RecordBatch, parts: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that stay small when dealt out, unless a single user's ratings don't."""
    rated, asked = (_flat(batch.column(name))[0] for name in ("numbers", "asks"))
    dealt = np.cumsum((rated + asked) * np.minimum(rated + asked, parts))
    cuts = np.searchsorted(dealt, np.arange(DEALT_AT_ONCE, dealt[-1] if len(dealt) else 0, DEALT_AT_ONCE))
    cuts = np.unique([0, *cuts, len(dealt)]).tolist()
    yield from (batch.slice(low, high - low) for low, high in zip(cuts[:-1], cuts[1:]))


def _deal(batch: pa.RecordBatch, sums: bool, parts: int) -> pa.RecordBatch:
    """One row for each part that the batch's users have to do with."""
    rated, number = _flat(batch.column("numbers"))
    asked, asks = _flat(batch.column("asks"))
    user, number = np.repeat(np.arange(len(rated)), rated), number.to_numpy().astype(np.int64)
    order = np.argsort(user << 32 | number)
    number, first = number[order], np.cumsum(rated) - rated
    stars, copies = (_flat(batch.column(name))[1].to_numpy()[order] for name in ("stars", "copies"))
    if not sums:
        # Only requests use the stars; equal ones take no room when compressed.
        stars = np.where(asked[user] > 0, stars, 0.0)
    asker, own = np.repeat(np.arange(len(asked)), asked), asks.field("_own").to_numpy().astype(np.int64)

    # How many of the user's businesses, the most rated ones first, each part has to see.
    who, part = np.append(user, asker), _part(np.append(number, own), parts)
    reach = np.append(np.arange(len(user)) + 1, np.searchsorted(user << 32 | number, asker << 32 | own, "right"))
    reach -= first[who]
    place = part * len(rated) + who
    order = np.lexsort((reach, place))
    last = order[np.append(place[order][1:] != place[order][:-1], True)] if len(order) else order
    who, part, reach = who[last], part[last], reach[last]

    there, at = np.unique(part, return_index=True)
    ask_rows, seen = _ranges((np.cumsum(asked) - asked)[who], asked[who]), _ranges(first[who], reach)
    users, entries, requests = (np.add.reduceat(x, at) if len(at) else x for x in (np.ones_like(who), reach, asked[who]))
    row = np.arange(len(who)) - np.repeat(at, users)
    columns = [
        (reach, users),
        (number[seen], entries),
        (stars[seen], entries),
        (copies[seen], entries),
        (np.repeat(row, asked[who]), requests),
        (asks.field("_request").to_numpy()[ask_rows], requests),
        (own[ask_rows], requests),
        (asks.field("mean_weight").to_numpy()[ask_rows], requests),
    ]
    by_part = zip(*(np.split(values, np.cumsum(sizes)[:-1]) for values, sizes in columns))
    packed = [_packed(values) for values in by_part] if len(there) else []
    return pa.record_batch([pa.array(there, pa.int32()), pa.array(packed, pa.binary())], names=["part", "packed"])


def _added_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each row of ``values`` over their copies."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[starts], np.add.reduceat(values[:, order], starts, axis=1) if len(keys) else values


class _Counts:
    """Sums for each pair (less rated business << 32 | other one), added up whenever many are new."""

    def __init__(self, sums: bool):
        self._sums, self._new, self._waiting = sums, [], 0
        self.keys, self.values = np.zeros(0, np.int64), np.zeros((6 if sums else 1, 0))

    def add(self, keys: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
        rows = [np.ones(len(keys)), *((x, y, x * y, x * x, y * y) if self._sums else ())]
        self._new.append(_added_up(keys, np.stack(rows)))
        self._waiting += len(self._new[-1][0])
        if self._waiting > max(2 * LISTED, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        keys, values = zip((self.keys, self.values), *self._new)
        self.keys, self.values = _added_up(np.concatenate(keys), np.concatenate(values, axis=1))
        self._new, self._waiting = [], 0


def _work_off(row: dict[str, np.ndarray], part: int, parts: int, counts: _Counts) -> tuple[np.ndarray, ...]:
    """Count the pairs that users dealt to ``part`` make there; return what their requests look up in it."""
    seen, number, stars, own, asker = (row[name] for name in ("seen", "numbers", "stars", "own", "askers"))
    number, own = number.astype(np.int64), own.astype(np.int64)
    first = np.cumsum(seen) - seen
    user = np.repeat(np.arange(len(seen)), seen)
    here = np.flatnonzero(_part(number, parts) == part)
    partners = here - first[user[here]] + 1
    ends = np.cumsum(partners)
    cuts = np.unique(np.searchsorted(ends, np.arange(LISTED, ends[-1] if len(ends) else 0, LISTED)))
    for some, lengths in zip(np.split(here, cuts), np.split(partners, cuts)):
        one, other = np.repeat(some, lengths), _ranges(first[user[some]], lengths)
        counts.add(number[one] << 32 | number[other], stars[one], stars[other])

    # The less rated business of a pair is the user's or the one asked for.
    held = np.bincount(user[here], minlength=len(seen))
    ask = np.repeat(np.arange(len(asker)), held[asker])
    entry = here[_ranges((np.cumsum(held) - held)[asker], held[asker])]
    theirs = number[entry] >= own[ask]
    mine = np.flatnonzero(_part(own, parts) == part)
    ask_too = np.repeat(mine, seen[asker[mine]])
    entry_too = _ranges(first[asker[mine]], seen[asker[mine]])
    less = number[entry_too] < own[ask_too]
    ask, entry = np.append(ask[theirs], ask_too[less]), np.append(entry[theirs], entry_too[less])
    copies = row["copies"][entry]
    ask, entry = np.repeat(ask, copies), np.repeat(entry, copies)
    return row["requests"][ask], own[ask].astype(np.int32), number[entry].astype(np.int32), stars[entry], row["weights"][ask]


def _answers(looked_up: tuple[np.ndarray, ...], counts: _Counts) -> Iterator[pa.RecordBatch]:
    """What was looked up, with the sums of the pair as seen from the business asked for."""
    _, own, number, _, _ = looked_up
    for low in range(0, len(own), ROWS_AT_ONCE):
        some = [column[low : low + ROWS_AT_ONCE] for column in looked_up]
        own, number = some[1].astype(np.int64), some[2].astype(np.int64)
        keys = np.maximum(own, number) << 32 | np.minimum(own, number)
        at = np.minimum(np.searchsorted(counts.keys, keys), max(len(counts.keys) - 1, 0))
        missing = counts.keys[at] != keys if len(counts.keys) else np.ones(len(keys), bool)
        found = counts.values[:, at] if len(counts.keys) else np.zeros((len(counts.values), len(keys)))
        if len(found) == 1:
            sums = [pa.nulls(len(keys), pa.float64())] * len(SUMS)
        else:
            n_x_y, turned = found[1:], own < number
            as_asked = [np.where(turned, n_x_y[other], n_x_y[row]) for row, other in enumerate((1, 0, 2, 4, 3))]
            sums = [pa.array(column, mask=missing) for column in as_asked]
        n = pa.array(found[0].astype(np.int64), mask=missing)
        yield pa.record_batch([*map(pa.array, some), n, *sums], names=["_request", "_own", "_number", "rating", "mean_weight", "n", *SUMS])


def look_up(profiles: DataFrame, parts: int, sums: bool = True, once: bool = False) -> DataFrame:
    """Every business that the users of requests rated, with the number n of raters it shares with the one asked for.

    ``profiles`` has a row for each user: ``numbers``, ``stars`` and ``copies``
    of the rated businesses and ``asks``, an array of (_request, _own,
    mean_weight), or null.  A business comes as often as ``copies`` says.  n is
    null without common raters.  With ``sums`` the stars of the common raters
    are added up: x for the business asked for, y for the other one.  ``once``
    returns each pair that has common raters a single time.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _bounded(batch, parts):
                yield _deal(some, sums, parts)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, looked_up = _Counts(sums), []
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("packed")):
                looked_up.append(_work_off(_unpacked(packed.as_buffer()), part, parts, counts))
        if not looked_up:
            return
        counts.settle()
        columns = tuple(map(np.concatenate, zip(*looked_up)))
        looked_up.clear()
        if once:
            _, kept = np.unique(columns[1].astype(np.int64) << 32 | columns[2], return_index=True)
            columns = tuple(column[kept] for column in columns)
        yield from _answers(columns, counts)

    dealt = profiles.select("numbers", "stars", "copies", "asks").mapInArrow(deal, DEALT)
    found = dealt.repartitionById(parts, F.col("part")).mapInArrow(answer, FOUND)
    return found.where(F.col("n").isNotNull()) if once else found
