"""Vectorised 64-bit hashes of the words and word shingles of many texts.

Words are runs of bytes between separators, by default the six ASCII white-space
characters.  All functions work on batches of UTF-8 texts inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count, base, np.uint64))])


WHITE_SPACE = b"\t\n\v\f\r "


def word_hashes(texts: list[bytes], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word.

    The second array has one more entry, the number of words.  A-Z count as a-z, and a
    line break must be among the ``separators``.  Memory beyond the two results is a few arrays of one block, or of the longest word.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    up, down = _powers(_BASE, min(len(data), BLOCK_BYTES)), _powers(_INVERSE, min(len(data), BLOCK_BYTES))
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        if end < len(data):  # cut at white space; a longer word stays whole
            spaces = np.flatnonzero(apart[data[at:end]])
            while not len(spaces):
                spaces = np.flatnonzero(apart[data[end : end + BLOCK_BYTES]]) + (end - at)
                end = min(len(data), end + BLOCK_BYTES)
            end = at + int(spaces[-1]) + 1
        part = data[at:end]
        if len(part) > len(up):
            up, down = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        edges = np.diff(np.concatenate([[True], apart[part]]).astype(np.int8))
        first, last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        part = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)])])
        hashes.append(mixed((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = end
    heads = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), heads)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, one set after the other.

    The second array holds where each set begins, and the end of the last.  A text with
    fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    words, heads = word_hashes(texts)
    sets = []
    with np.errstate(over="ignore"):
        step = np.uint64(0xD6E8FEB86659FD93)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mixed(runs * step + words[k : k + len(runs)])
        for first, last in zip(heads[:-1], heads[1:]):
            if last - first >= width:
                sets.append(np.unique(runs[first : last - width + 1]))
            elif last > first:
                short = np.uint64(last - first)
                for word in words[first:last]:
                    short = mixed(short * step + word)
                sets.append(np.array([short], np.uint64))
            else:
                sets.append(np.empty(0, np.uint64))
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), np.cumsum([0] + [len(s) for s in sets])


def minhash_signatures(sets: np.ndarray, heads: np.ndarray, coordinates: int, seed: int = 1) -> np.ndarray:
    """One row of ``coordinates`` MinHash values (32 bits each) for every set; zeros for empty sets."""
    random = np.random.default_rng(seed)
    keys = random.integers(0, 1 << 63, coordinates, np.uint64)
    odd = random.integers(0, 1 << 63, coordinates, np.uint64) * np.uint64(2) + np.uint64(1)
    full = np.flatnonzero(np.diff(heads))
    signatures = np.zeros((len(heads) - 1, coordinates), np.int32)
    if len(full):
        for k in range(coordinates):
            least = np.minimum.reduceat((sets ^ keys[k]) * odd[k], heads[:-1][full])
            signatures[full, k] = (mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return signatures


def byte_blocks(texts: list[bytes | None], most: int = 4 * BLOCK_BYTES):
    """Cut a batch into runs of texts of about ``most`` bytes; null texts become empty ones.

    Yields the index of the first text of each run, and the run.
    """
    run, first, held = [], 0, 0
    for at, text in enumerate(texts):
        run.append(text or b"")
        held += len(run[-1])
        if held >= most:
            yield first, run
            run, first, held = [], at + 1, 0
    if run:
        yield first, run
