"""Token counts of whole texts under a byte-level BPE tokenizer.

A text's tokens are the sum over its pre-tokens (a word with its leading space, a number, a
run of punctuation or white space), so each pre-token needs to be encoded only once.  Every
task starts with a broadcast table of the lengths of common pre-tokens, encodes the ones it
doesn't find there, and remembers them.  No pre-token ever leaves its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies, with letters and digits as ``re`` knows them.
#: To ``re``, the separators 1C to 1F are white space; to the vocabularies they aren't.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|[_\x1c-\x1f])+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
#: A task forgets what it has learned beyond so many characters.
CACHE_CHARACTERS = 8_000_000


def common_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the vocabulary's own entries that are whole pre-tokens."""
    piece = re.compile(PIECES)
    texts = (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(with_added_tokens=False)))
    whole = sorted({t for t in texts if "�" not in t and (m := piece.fullmatch(t)) and m[0]})
    return {t: len(e.ids) for t, e in zip(whole, tokenizer.encode_batch_fast(whole, add_special_tokens=False))}


def _doubtful(tokenizer: Tokenizer, piece: re.Pattern) -> str:
    """A pattern for characters that the tokenizer may sort into other classes than ``PIECES`` does.

    Character classes differ a little between libraries, so texts with such characters are
    encoded whole.  Those of the basic plane are found by trying; all beyond it are in doubt.
    """
    codes = [c for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    probes = "".join(f"a{chr(c)}1" for c in codes)
    theirs = {end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str(probes)}
    ours = {m.end() for m in piece.finditer(probes)}
    odd = sorted({chr(codes[(at - 1) // 3]) for at in theirs ^ ours})
    return "[" + "".join(map(re.escape, odd)) + "\U00010000-\U0010FFFF]"


class _Lengths(dict):
    """Token counts by pre-token: the common ones, and those that the task has met."""

    def __init__(self, common: dict[str, int], tokenizer: Tokenizer):
        super().__init__(common)
        self.common, self.tokenizer, self.learned = common, tokenizer, 0

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self.learned += len(piece) + 16
        if self.learned > CACHE_CHARACTERS:
            self.clear()
            self.update(self.common)
            self.learned = len(piece)
        self[piece] = count
        return count


def _counter(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, common, doubtful, special = shared.value
        tokenizer, piece, doubtful = Tokenizer.from_str(definition), re.compile(PIECES), re.compile(doubtful)
        lengths = _Lengths(common, tokenizer)
        for batch in batches:
            counts = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                if not text:
                    counts.append(0)
                elif any(s in text for s in special) or (not text.isascii() and doubtful.search(text)):
                    counts.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
                else:
                    counts.append(sum(map(lengths.__getitem__, piece.findall(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], [*batch.schema.names[:-1], "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``tokenizer_file`` is a ``.json`` file with a byte-level BPE model, read on the driver.
    No begin, end or padding tokens are added, and nothing is cut off; a special token's
    string inside a text counts as that one token.  Null and empty texts have no tokens.
    Rows with a null or repeated id are counted like any other.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    setup = (tokenizer.to_str(), common_lengths(tokenizer), _doubtful(tokenizer, re.compile(PIECES)), special)
    shared = documents.sparkSession.sparkContext.broadcast(setup)
    rows = documents.select(F.col(id_column), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(_counter(shared), schema)
