"""Adaptive context-mixing range coder for token ids.

Coded ids start with a table of their statistics: which ids occur, how often, and
which id follows each most often. Blocks of ids come next. Each starts from the table
alone, so it can be read without the others; a checksum guards its ids. Three
predictions are mixed for every id:

* order 2: the id that last followed the previous two ids in this block;
* order 1: the id that last followed the previous one in this block, or, if there is
  none yet, the one that follows it most often in the table;
* order 0: the frequency of each id in the table, within groups of ids whose shares
  adapt to what the block has held so far.

Guesses of order 1 and 2 have a confidence that grows with each hit, and how far each
confidence is trusted is learned from the hits too. The mixture has a simple cumulative
distribution, which drives a range coder with 64-bit state and 32-bit output words. All
blocks of a call advance together, one id each, so every step is a handful of numpy
operations over the blocks.

Layout, in little-endian 32-bit numbers: bytes in the table, the table (compressed, then
filled up to whole numbers), and for each block the number of ids, the number of words,
the crc32 of the ids as unsigned 32-bit numbers, and the words.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
#: Most different ids in one call.
MOST_DIFFERENT = 1 << 20
_GROUPS, _GROUP_BITS, _WEIGHT_BITS = 128, 12, 5
_SLOTS = (1 << 10, 1 << 11)  # contexts of order 1 and 2 that a block tells apart
_REFRESH = 32  # ids between updates of the shares of groups
_PRIOR = 400  # ids that the table's shares of groups count for in each block
_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)


class _Statistics:
    """What is known of all ids of a call. Blocks are coded in ranks: places of ids in ascending order.

    ``levels`` are frequencies in eighths of a power of two. ``followers`` hold, for
    each rank, the rank that follows it most often times 16, plus a confidence up to
    15; 0 stands for none.
    """

    def __init__(self, ids: np.ndarray, levels: np.ndarray, followers: np.ndarray):
        self.ids, self.levels, self.followers = ids, levels, followers
        counts = np.maximum(np.exp2(levels / 8), 1).astype(np.int64)
        before = np.cumsum(counts) - counts
        # Ranks and occurrences count alike, so that no group has many more than its part of either.
        group = (_GROUPS * (before / counts.sum() + np.arange(len(ids)) / len(ids)) / 2).astype(np.int64)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(first, append=len(ids))
        self.group = np.repeat(np.arange(len(first)), sizes)
        self.shares = np.add.reduceat(counts, first) / counts.sum()
        self.bits = max(13, int(sizes.max()).bit_length() + 1)
        within = np.cumsum(counts) - before[first][self.group]
        mass = np.add.reduceat(counts, first)[self.group]
        ends = within * ((1 << self.bits) - sizes[self.group]) // mass + np.arange(len(ids)) - first[self.group] + 1
        self.starts = np.concatenate([[0], ends[:-1]])
        self.starts[first] = 0
        self.widths = ends - self.starts

    @classmethod
    def of(cls, ids: np.ndarray) -> tuple[_Statistics, np.ndarray]:
        """The statistics of ``ids``, and their ranks."""
        different, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
        if len(different) > MOST_DIFFERENT:
            raise ValueError(f"more than {MOST_DIFFERENT} different ids")
        pairs, times = np.unique(ranks[:-1] * len(different) + ranks[1:], return_counts=True)
        order = np.argsort(times, kind="stable")  # the most frequent pair of each rank is written last
        order = order[times[order] > 3]
        followers = np.zeros(len(different), np.int64)
        before, after = np.divmod(pairs[order], len(different))
        followers[before] = after << 4 | np.maximum(15 * times[order] // counts[before], 1)
        return cls(different.astype(np.int64), np.round(8 * np.log2(counts)).astype(np.uint8), followers), ranks

    def to_bytes(self) -> bytes:
        columns = np.diff(self.ids, prepend=0), self.followers
        planes = [np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for c in columns]
        return zlib.compress(b"".join([self.levels.tobytes(), *planes]), 9)

    @classmethod
    def from_bytes(cls, data: bytes) -> _Statistics:
        try:
            planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(9, -1)
        except zlib.error as damage:
            raise ValueError("the table of statistics is damaged") from damage
        steps, followers = (np.ascontiguousarray(planes[k: k + 4].T).view("<u4").ravel().astype(np.int64) for k in (1, 5))
        return cls(np.cumsum(steps), planes[0], followers)


class _Model:
    """The mixed prediction for the next rank of each block."""

    def __init__(self, blocks: int, known: _Statistics):
        self.known, self.groups = known, len(known.shares)
        self.unit_bits = known.bits + _GROUP_BITS
        self.total_bits = self.unit_bits + _WEIGHT_BITS
        self.lane = np.arange(blocks)
        self.tables = [np.zeros(blocks * slots, np.int32) for slots in _SLOTS]  # rank * 16 + confidence
        self.rates = [np.tile(np.arange(16) * 240 + 120, blocks) for _ in _SLOTS]  # hits in 4096, by confidence
        self.counts = np.tile(known.shares * _PRIOR, (blocks, 1))
        self.bounds = np.zeros((blocks, self.groups + 1), np.int64)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.steps = 0

    def keep(self, blocks: int) -> None:
        """Go on with the first blocks only."""
        for name in ("lane", "counts", "bounds", "last", "before"):
            setattr(self, name, getattr(self, name)[:blocks])

    def predict(self) -> None:
        if self.steps % _REFRESH == 0:
            sums = np.cumsum(self.counts, axis=1)
            np.floor(sums * (((1 << _GROUP_BITS) - self.groups) / sums[:, -1:]), out=sums)
            self.bounds[:, 1:] = sums
            self.bounds[:, 1:] += np.arange(1, self.groups + 1)
            self.bounds[:, -1] = 1 << _GROUP_BITS
            self.flat = self.bounds.ravel()
        self.steps += 1
        keys = self.last * 0x9E3779B1, (self.last * 0x85EBCA6B) ^ (self.before * 0xC2B2AE35)
        self.slots = [((key >> 15) & (slots - 1)) + self.lane * slots for key, slots in zip(keys, _SLOTS)]
        first, second = (table[slot] for table, slot in zip(self.tables, self.slots))
        self.entries = [np.where(first == 0, self.known.followers[self.last], first), second]
        self.guesses = [entry >> 4 for entry in self.entries]
        self.levels = [(entry & 15) + self.lane * 16 for entry in self.entries]
        self.trust = [rate[level] for rate, level in zip(self.rates, self.levels)]
        most = (1 << _WEIGHT_BITS) - 1
        second = self.trust[1] * most >> 12
        first = (most - second) * self.trust[0] >> 12
        self.base = most + 1 - first - second
        self.masses = [first << self.unit_bits, second << self.unit_bits]

    def base_span(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of ranks in the order-0 part of the distribution."""
        at = self.lane * (self.groups + 1) + self.known.group[ranks]
        low = self.flat[at]
        share = (self.flat[at + 1] - low) * self.base
        return (low << self.known.bits) * self.base + self.known.starts[ranks] * share, self.known.widths[ranks] * share

    def learn(self, ranks: np.ndarray) -> None:
        for table, slot, entry, guess, rate, level, trust in zip(self.tables, self.slots, self.entries, self.guesses, self.rates, self.levels, self.trust):
            hit = guess == ranks
            sure = entry & 15
            table[slot] = np.where(hit, entry + (sure < 15), np.where(sure > 1, entry - (sure + 1 >> 1), ranks << 4 | 1))
            rate[level] = trust + ((hit * 4095 - trust) >> 4)
        self.counts[self.lane, self.known.group[ranks]] += 1
        self.before, self.last = self.last, ranks


def encode_ids(ids: np.ndarray) -> bytes:
    """Code an array of unsigned 32-bit ids. No ids give no bytes."""
    if not len(ids):
        return b""
    known, ranks = _Statistics.of(ids)
    blocks = -(-len(ids) // BLOCK_IDS)
    last = len(ids) - (blocks - 1) * BLOCK_IDS
    steps = np.zeros((blocks, BLOCK_IDS), np.int64)
    steps.ravel()[: len(ids)] = ranks
    steps = np.ascontiguousarray(steps.T)
    model = _Model(blocks, known)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, written = np.zeros((blocks, BLOCK_IDS + 2), np.uint32), np.zeros(blocks, np.int64)
    for step in range(min(BLOCK_IDS, len(ids))):
        if step == last and blocks > 1:
            model.keep(blocks - 1)
        live = len(model.lane)
        own, lo, wi = steps[step, :live], low[:live], width[:live]
        model.predict()
        start, size = model.base_span(own)
        for guess, mass in zip(model.guesses, model.masses):
            start += mass * (guess < own)
            size += mass * (guess == own)
        unit = wi >> np.uint64(model.total_bits)
        lo += unit * start.view(np.uint64)
        np.multiply(unit, size.view(np.uint64), out=wi)
        at = np.flatnonzero(wi <= _LOW)
        if len(at):
            some, span = lo[at], wi[at]
            apart = (some >> _WORD) != ((some + span - np.uint64(1)) >> _WORD)
            span = np.where(apart, _LOW - (some & _LOW) + np.uint64(1), span)
            words[at, written[at]] = some >> _WORD
            written[at] += 1
            lo[at], wi[at] = some << _WORD, span << _WORD
        model.learn(own)
    ends = written + 2
    words[np.arange(blocks), written] = low >> _WORD
    words[np.arange(blocks), written + 1] = low & _LOW
    raw = ids.astype("<u4")
    table = known.to_bytes()
    found = [np.array([len(table)], "<u4").tobytes(), table, bytes(-len(table) % 4)]
    for k in range(blocks):
        own = raw[k * BLOCK_IDS: (k + 1) * BLOCK_IDS]
        found += np.array([len(own), ends[k], zlib.crc32(own)], "<u4").tobytes(), words[k, : ends[k]].astype("<u4").tobytes()
    return b"".join(found)


def decode_ids(data: bytes) -> np.ndarray:
    """Read blocks back. Raises ValueError if the table or a block does not match its checksum."""
    if not data:
        return np.zeros(0, np.uint32)
    numbers = np.frombuffer(data, "<u4")
    size = int(numbers[0])
    known = _Statistics.from_bytes(data[4: 4 + size])
    heads, at = [], 1 + -(-size // 4)
    while at < len(numbers):
        heads.append((numbers[at], at + 3, numbers[at + 2]))
        at += 3 + int(numbers[at + 1])
    # Longer blocks first, so that those still running are always the leading ones.
    order = sorted(range(len(heads)), key=lambda k: -int(heads[k][0]))
    lengths = np.array([heads[k][0] for k in order], np.int64)
    place = np.array([heads[k][1] for k in order], np.int64)
    blocks = len(order)
    numbers = np.concatenate([numbers, np.zeros(2, "<u4")])
    model = _Model(blocks, known)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    code = numbers[place].astype(np.uint64) << _WORD | numbers[place + 1].astype(np.uint64)
    place += 2
    found = np.zeros((int(lengths[0]), blocks), np.uint32)
    offset = np.arange(blocks) << _GROUP_BITS
    rank_at = np.repeat(np.arange(len(known.ids)), known.widths)  # by place in the order-0 distribution, with equal groups
    for step in range(len(found)):
        live = int(np.searchsorted(-lengths, -step, "left"))
        if live < len(model.lane):
            model.keep(live)
            model.flat = model.flat[: live * (model.groups + 1)]
        lo, wi = low[:live], width[:live]
        model.predict()
        unit = wi >> np.uint64(model.total_bits)
        target = np.minimum((code[:live] - lo) // unit, np.uint64((1 << model.total_bits) - 1)).view(np.int64)
        swap = model.guesses[0] > model.guesses[1]
        near, far = np.where(swap, model.guesses[1], model.guesses[0]), np.where(swap, model.guesses[0], model.guesses[1])
        near_mass = np.where(swap, model.masses[1], model.masses[0])
        far_mass = model.masses[0] + model.masses[1] - near_mass
        both = near == far
        near_mass = np.where(both, near_mass + far_mass, near_mass)
        far_mass = np.where(both, 0, far_mass)
        (near_start, near_size), (far_start, far_size) = model.base_span(near), model.base_span(far)
        rest = target - np.where(target >= near_start + near_size + near_mass, near_mass, 0)
        is_near = (target >= near_start) & (target < near_start + near_size + near_mass)
        past = rest >= far_start + far_size + far_mass
        is_far = ~is_near & ~past & (rest >= far_start)
        rest = np.where(past, rest - far_mass, rest) // model.base
        rest = np.clip(rest, 0, (1 << model.unit_bits) - 1)
        # Bounds of all blocks, each shifted by its number, are one ascending list.
        shifted = (rest >> known.bits) + offset[:live]
        if step % _REFRESH == 0:
            ladder = (model.bounds[:, 1:] + offset[:live, None]).ravel()
        part = np.searchsorted(ladder, shifted, "right") - model.lane * model.groups
        at = model.lane * (model.groups + 1) + part
        start = model.flat[at]
        own = rank_at[(part << known.bits) + (rest - (start << known.bits)) // (model.flat[at + 1] - start)]
        own = np.where(is_near, near, np.where(is_far, far, own))
        start, size = model.base_span(own)
        for guess, mass in zip(model.guesses, model.masses):
            start += mass * (guess < own)
            size += mass * (guess == own)
        lo += unit * start.view(np.uint64)
        np.multiply(unit, size.view(np.uint64), out=wi)
        at = np.flatnonzero(wi <= _LOW)
        if len(at):
            some, span = lo[at], wi[at]
            apart = (some >> _WORD) != ((some + span - np.uint64(1)) >> _WORD)
            span = np.where(apart, _LOW - (some & _LOW) + np.uint64(1), span)
            code[at] = code[at] << _WORD | numbers[place[at]].astype(np.uint64)
            place[at] += 1
            lo[at], wi[at] = some << _WORD, span << _WORD
        model.learn(own)
        found[step, :live] = own
    parts: list[np.ndarray] = [np.zeros(0, np.uint32)] * blocks
    by_block = np.ascontiguousarray(found.T)
    for row, k in enumerate(order):
        parts[k] = known.ids[by_block[row, : lengths[row]]].astype(np.uint32)
        if zlib.crc32(parts[k].astype("<u4")) != heads[k][2]:
            raise ValueError(f"block {k} does not match its checksum")
    return np.concatenate(parts)
