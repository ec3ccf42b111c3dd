"""Remove long passages that an earlier document already has, byte by byte.

A passage is repeated if ``length`` bytes in a row also occur in a document with
a smaller id.  Equal passages are found by sorting suffixes of all texts
together.  The sort inserts one symbol of every text per round into the
collection's Burrows-Wheeler transform and updates the common prefixes (Bauer,
Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT
of string collections", and their sequel on common prefixes).  Its rounds are as
many as the longest text has symbols, so whole documents would be too long.

Documents are therefore cut where their content says so.  The smallest hash of
a few bytes within a window of ``length`` bytes is the same wherever that window
occurs.  Neighbouring windows with one smallest hash form a piece of less than
twice the length, and all equal windows are in pieces of the same hash:

1. documents are dealt to groups, which send the hashes of their pieces;
2. hashes that only one document has are sorted out;
3. groups send the other pieces, each different one once with the smallest and
   largest document that has it, so a passage in a third of all documents is
   one row per group;
4. different pieces of one hash are sorted together as above, and for each
   window the smallest document goes back to the groups that asked;
5. groups cut what an earlier document has.

No step holds more than a group or share, whose size does not grow with the
corpus; their number does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_BYTES = 24
SLICE = 1 << 20
BATCH = 1 << 19  # symbols sorted together, if one hash has no more
GROUP_BYTES = 8 << 20
NO_ID = (1 << 63) - 1
_KEPT = "doc_id long, spans array<struct<start: long, stop: long>>, kept binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, windows) of the pieces of one stretch of bytes."""
    width = length - SEED_BYTES + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    low = np.zeros(len(data) - SEED_BYTES + 1, np.uint64)
    for i in range(0, SEED_BYTES, 8):
        low = low * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(low)]
    low = _mixed(low)
    span = 1
    while span < width:  # the smallest of ever longer runs of hashes
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    sizes = np.diff(np.append(starts, len(low)))
    if (long := sizes > width).any():  # a hash that comes again and again
        parts = np.where(long, -(-sizes // width), 1)
        nth = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
        starts, left = np.repeat(starts, parts) + nth * width, np.repeat(sizes, parts) - nth * width
        sizes = np.minimum(left, width)
    return low[starts], starts, sizes


def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE + 256, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


# A text's hash is the sum of its symbols' numbers times the powers of their places.
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Group:
    """The texts of a group of documents, end to end, and their pieces."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.ids = table.column("id").to_numpy()
        texts = [t or b"" for t in table.column("text").to_pylist()]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def slices(self):
        """(data offset, hashes, starts, windows, documents), some MB at a time.
        Windows that reach into the next text are left out."""
        n = len(self.data)
        for a in range(0, n - self.length + 1, SLICE):
            data = self.data[a:min(n, a + SLICE + self.length - 1)]
            hashes, starts, sizes = pieces(data, self.length)
            doc = np.searchsorted(self.ends, starts + a, side="right")
            room = self.ends[doc] - (starts + a) - self.length + 1
            crossing = np.flatnonzero(room < sizes)
            # What is left of a piece after a text ends starts with the next text.
            more = [(hashes[i], begin, stop, d) for i in crossing.tolist()
                    for begin, stop, d in self._rest(a, int(starts[i]), int(starts[i] + sizes[i]), int(doc[i]))]
            sizes = np.minimum(sizes, np.maximum(room, 0))
            if more:
                h, b, e, d = (np.array(x) for x in zip(*more))
                hashes, starts = np.append(hashes, h.astype(np.uint64)), np.append(starts, b)
                sizes, doc = np.append(sizes, e - b), np.append(doc, d)
            keep = sizes > 0
            yield a, hashes[keep], starts[keep], sizes[keep], self.ids[doc[keep]]

    def _rest(self, a: int, start: int, stop: int, doc: int):
        while self.ends[doc] - a < stop:
            begin, doc = int(self.ends[doc]) - a, doc + 1
            end = min(stop, int(self.ends[doc]) - a - self.length + 1) if doc < len(self.ends) else begin
            if end > begin:
                yield begin, end, doc
            if doc >= len(self.ends):
                return

    def chosen(self, hashes: np.ndarray):
        """(data offset, hashes, starts, windows, documents) of the pieces with one of the
        short ``hashes``."""
        wanted = np.unique(hashes)
        for a, found, starts, sizes, ids in self.slices():
            short = _short(found)
            keep = wanted[np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)] == short
            if keep.any():
                yield a, found[keep], starts[keep], sizes[keep], ids[keep]

    def names(self, a: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each piece, from sums over the slice."""
        data = self.data[a:a + SLICE + self.length - 1]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_SYMBOLS[data] * _POWERS[:len(data)])))
        return _mixed((sums[starts + sizes + self.length - 1] - sums[starts]) * _INVERSES[starts]
                      + sizes.astype(np.uint64))

    def texts(self, a: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The bytes of pieces, one after the other."""
        lengths = sizes + self.length - 1
        return self.data[np.repeat(starts + a - (lengths.cumsum() - lengths), lengths) + np.arange(lengths.sum())]


def _shares(of: np.ndarray, shares: int) -> list[tuple[int, np.ndarray]]:
    """The rows of each share that a hash falls into."""
    share = (of % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    found, first = np.unique(share[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, first[1:])))


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash.  Within a share it tells all but about one in ten
    thousand apart, and a chance match only means another piece to sort."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _packed(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of integers and arrays, the arrays as bytes."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in c],
                                 pa.int64() if n in ("share", "grp") else pa.binary())
                     for n, c in zip(names, columns)})


def _column(table: pa.Table, name: str, kind: type | str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _hashes_of_groups(length: int, shares: int):
    def send(table: pa.Table) -> pa.Table:
        seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, hashes, _, _, ids in Group(table, length).slices():
            order = np.lexsort((ids, hashes))
            h, d = hashes[order], ids[order]
            new = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1]))) if len(h) else np.zeros(0, bool)
            seen[0].append(h[new])
            seen[1].append(d[new])
        h, d = map(np.concatenate, seen)
        order = np.lexsort((d, h))
        h, d = h[order], d[order]
        values, first, count = np.unique(h, return_index=True, return_counts=True)
        several = d[first] != d[first + count - 1] if len(h) else np.zeros(0, bool)
        group = table.column("grp")[0].as_py()
        return _packed([(share, group, _short(values[rows]), several[rows]) for share, rows in _shares(values, shares)],
                       ["share", "grp", "hashes", "several"])
    return send


def _shared_hashes(table: pa.Table) -> pa.Table:
    hashes, several = _column(table, "hashes", np.uint32), _column(table, "several", bool)
    values, back, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = (count > 1) | (np.bincount(back, several, len(values)) > 0)
    ends = np.cumsum([len(x) // 4 for x in table.column("hashes").to_pylist()])
    keep = np.split(shared[back], ends[:-1])
    return _packed([(g, h[k]) for g, h, k in zip(table.column("grp").to_pylist(), np.split(hashes, ends[:-1]), keep)
                    if k.any()], ["grp", "hashes"])


def _pieces_of_groups(length: int, shares: int):
    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        names = ["share", "grp", "hashes", "names", "low", "more", "sizes", "symbols"]
        if not docs.num_rows or not shared.num_rows:
            return _packed([], names)
        group, out = Group(docs, length), []
        for a, hashes, starts, sizes, ids in group.chosen(_column(shared, "hashes", np.uint32)):
            name = group.names(a, starts, sizes)
            _, first, back = np.unique(name, return_index=True, return_inverse=True)
            low, high = np.full(len(first), NO_ID), np.full(len(first), -NO_ID)
            np.minimum.at(low, back, ids)
            np.maximum.at(high, back, ids)
            for share, rows in _shares(hashes[first], shares):
                one = first[rows]
                text = group.texts(a, starts[one], sizes[one])
                out.append((share, docs.column("grp")[0].as_py(), _short(hashes[one]), name[one], low[rows],
                            high[rows] - low[rows],
                            sizes[one].astype(np.uint8), np.frombuffer(pa.compress(
                                text.tobytes(), "zstd", asbytes=True), np.uint8)))
        return _packed(out, names)
    return send


def sorted_suffixes(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, suffix length, common prefix with the one before) of all suffixes
    of many short texts in sorted order.  Symbols are 1 to 255.

    Round by round, the next symbol to the left of each text is inserted into
    the transform.  The place of the longer suffix follows from how many such
    symbols stand before the shorter one.
    """
    n, ends = len(lengths), lengths.cumsum()
    suffix = np.arange(n, dtype=np.uint32) << 8  # the text's number and the suffix length
    bwt, common = symbols[ends - 1], np.zeros(n + 1, np.uint8)  # one more, for ranges up to the end
    text, at = np.arange(n), np.arange(n)  # texts that go on, and where their last suffix is
    for length in range(1, int(lengths.max(initial=0)) + 1):
        order = np.argsort(bwt, kind="stable")
        order = order[np.count_nonzero(bwt == 0):]  # the others have ended
        total = n + len(order)
        place = np.empty(len(bwt), np.int32)
        place[order] = np.arange(n, total, dtype=np.int32)
        new = place[at]
        by_place = np.argsort(new)
        new, text = new[by_place], text[by_place]
        old = np.ones(total, bool)
        old[new] = False
        before = np.where(lengths[text] > length, symbols[np.maximum(ends[text] - length - 1, 0)], 0)
        # A common prefix changes for new suffixes and those right after them.
        touched = ~old
        touched[1:] |= touched[:-1].copy()
        touched = np.flatnonzero(touched[n:])
        one, other = order[touched], order[touched - 1]
        same = (touched > 0) & (bwt[one] == bwt[other])
        after = touched + n
        one, other, after_same = one[same], other[same], after[same]
        falling = np.argsort(-other)  # so that the ranges between are empty
        ranges = np.stack([other[falling] + 1, one[falling] + 1], axis=1).ravel()
        shortest = np.minimum.reduceat(common, ranges)[::2] if len(ranges) else np.zeros(0, np.uint8)
        columns = []
        for column, value in ((bwt, before), (suffix, (text << 8) + length), (common[:-1], 0)):
            grown = np.empty(total, column.dtype)
            grown[old] = column
            grown[new] = value
            columns.append(grown)
        bwt, suffix, common = columns
        common[after] = 0
        common[after_same[falling]] = shortest + 1
        common = np.append(common, np.uint8(0))
        going = before > 0
        text, at = text[going], new[going]
        if not len(text):
            break
    return (suffix >> 8).astype(np.int64), (suffix & 255).astype(np.int64), common[:-1]


def _smallest_documents(length: int):
    """For each piece's windows, the smallest document that has the same bytes."""
    def answer(table: pa.Table) -> pa.Table:
        names, low, more = (_column(table, c, k) for c, k in (("names", np.uint64), ("low", np.int64), ("more", np.int64)))
        sizes = _column(table, "sizes", np.uint8).astype(np.int64)
        counts = [len(x) // 8 for x in table.column("names").to_pylist()]
        group = np.repeat(table.column("grp").to_numpy(), counts)
        ends = np.cumsum(counts)
        raw = []
        for blob, a, b in zip(table.column("symbols").to_pylist(), ends - counts, ends):
            raw.append(pa.decompress(blob, int(sizes[a:b].sum()) + (length - 1) * int(b - a), "zstd", asbytes=True))
        symbols, lengths = np.frombuffer(b"".join(raw), np.uint8), sizes + length - 1
        begin = lengths.cumsum() - lengths
        # Equal pieces of several groups are one text.
        _, first, back = np.unique(names, return_index=True, return_inverse=True)
        least = np.full(len(first), NO_ID)
        np.minimum.at(least, back, low)
        hashes, out = _column(table, "hashes", np.uint32)[first], []
        window_low = np.repeat(least, sizes[first])
        window_at = sizes[first].cumsum() - sizes[first]
        # A piece that is alone under its hash has nothing to be sorted among.
        by_hash = np.argsort(hashes, kind="stable")
        alone = np.concatenate(([True], np.diff(hashes[by_hash]) != 0, [True]))
        by_hash = by_hash[~(alone[1:] & alone[:-1])]
        cuts = np.flatnonzero(np.diff(hashes[by_hash])) + 1
        load = lengths[first][by_hash].cumsum()
        batches, last = [], 0
        for c in [*cuts.tolist(), len(by_hash)] if len(by_hash) else []:
            if c == len(by_hash) or load[c - 1] - (load[last - 1] if last else 0) >= BATCH:
                batches.append(by_hash[last:c])
                last = c
        for one in batches:
            long = lengths[first][one]
            at = np.repeat(begin[first][one] - (long.cumsum() - long), long) + np.arange(long.sum())
            # No UTF-8 text has the byte 255, so all symbols can be raised by one.
            who, size, common = sorted_suffixes(symbols[at] + np.uint8(1), long)
            window = size >= length
            runs = np.flatnonzero(np.concatenate(([True], common[1:] < length)))
            owner = np.where(window, least[one][who], NO_ID)
            smallest = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(who))))
            w = who[window]
            window_low[window_at[one][w] + long[w] - size[window]] = smallest[window]
        for g in np.unique(group).tolist():
            mine = np.flatnonzero(group == g)
            b, many = back[mine], sizes[mine]
            offset = np.arange(many.sum()) - np.repeat(many.cumsum() - many, many)
            found = window_low[np.repeat(window_at[b], many) + offset]
            useful = found < np.repeat(low[mine] + more[mine], many)
            if useful.any():
                asked = np.unique(np.repeat(hashes[b], many)[useful])
                # Windows in a row with one smallest document are one entry.
                name, at, low_of = np.repeat(names[mine], many)[useful], offset[useful], found[useful]
                first_of = np.flatnonzero(np.concatenate(([True], (name[1:] != name[:-1]) | (at[1:] != at[:-1] + 1)
                                                          | (low_of[1:] != low_of[:-1]))))
                out.append((g, asked, name[first_of], at[first_of].astype(np.uint8),
                            np.diff(np.append(first_of, len(at))).astype(np.uint8), low_of[first_of]))
        return _packed(out, ["grp", "hashes", "names", "offsets", "windows", "low"])
    return answer


def _cut(length: int):
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(docs, length) if docs.num_rows else None
        gone = np.zeros(len(group.data) + 1 if group else 1, np.int32)  # windows that begin less those that end
        if group and answers.num_rows:
            names, offsets = _column(answers, "names", np.uint64), _column(answers, "offsets", np.uint8)
            windows, low = _column(answers, "windows", np.uint8), _column(answers, "low", np.int64)
            order = np.argsort(names, kind="stable")
            names, offsets, windows, low = names[order], offsets[order], windows[order], low[order]
            for a, _, starts, sizes, ids in group.chosen(_column(answers, "hashes", np.uint32)):
                name = group.names(a, starts, sizes)
                first, last = (np.searchsorted(names, name, s) for s in ("left", "right"))
                many = last - first
                row = np.arange(many.sum()) - np.repeat(many.cumsum() - many, many) + np.repeat(first, many)
                earlier = low[row] < np.repeat(ids, many)
                window = (np.repeat(starts, many) + offsets[row])[earlier]
                last = window + windows[row][earlier] - 1
                here = gone[a:a + SLICE + length]
                here += np.bincount(window, minlength=len(here)).astype(np.int32)
                here -= np.bincount(last + length, minlength=len(here))[:len(here)].astype(np.int32)
        if not group:
            return pa.table({"doc_id": pa.array([], pa.int64()), "spans": pa.array([], pa.list_(pa.struct(
                [("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array([], pa.binary())})
        removed, spans, kept = gone.cumsum()[:-1] > 0, [], []
        for a, b in zip(np.concatenate(([0], group.ends[:-1])).tolist(), group.ends.tolist()):
            here = removed[a:b]
            edge = np.flatnonzero(np.diff(np.concatenate(([False], here, [False])).astype(np.int8)))
            spans.append([{"start": s, "stop": e} for s, e in edge.reshape(-1, 2).tolist()])
            kept.append(group.data[a:b][~here].tobytes())
        return pa.table({"doc_id": docs.column("doc_id"), "spans": pa.array(spans, pa.list_(pa.struct(
            [("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array(kept, pa.binary())})
    return cut


def without_repeated_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id",
                              text: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(``doc_id``, ``spans``, ``kept``), one row per row of ``docs``.

    ``spans`` are the removed stretches of the text's UTF-8 bytes (first byte,
    byte after the last), and ``kept`` is the rest.  A byte goes if it lies in
    ``length`` (32 to 140) bytes that also start in a document with a smaller
    ``doc_id``, judged on the texts as given.  Null texts are empty.  Rows
    with one ``doc_id`` do not remove each other's text.  Rows without an id
    count as the last documents.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.encode(F.col(text), "UTF-8").alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = size // group_bytes + 1
    dealt = rows.withColumn("grp", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)))
    by_group = dealt.groupBy("grp")
    hashes = by_group.applyInArrow(_hashes_of_groups(length, groups),
                                   "share long, grp long, hashes binary, several binary")
    shared = hashes.groupBy("share").applyInArrow(_shared_hashes, "grp long, hashes binary")
    sent = by_group.cogroup(shared.groupBy("grp")).applyInArrow(
        _pieces_of_groups(length, groups), "share long, grp long, hashes binary, names binary, low binary, "
                                           "more binary, sizes binary, symbols binary")
    answers = sent.groupBy("share").applyInArrow(
        _smallest_documents(length), "grp long, hashes binary, names binary, offsets binary, "
                                     "windows binary, low binary")
    return by_group.cogroup(answers.groupBy("grp")).applyInArrow(_cut(length), _KEPT) \
        .withColumnRenamed("doc_id", doc_id)
