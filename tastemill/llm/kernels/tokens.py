"""Tokenize blocks of texts, caching token ids so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from tastemill.llm.kernels.runs import to_binary_array, offsets_from_lengths
from tastemill.llm.kernels.words import byte_table, text_blocks

# Size limit for each worker's cache of words and their token ids (about a million words).
MAX_REMEMBERED_BYTES = 40 << 20

_LONGEST_REMEMBERED = 48
_MAX_CHUNKS = 256
_BLOCK_BYTES = 1 << 21

# Small batches keep the tokenizer's result objects in the CPU cache.
_TEXTS_PER_CALL = 16
_WORDS_PER_SENTENCE = 32

# A space followed by Latin-1 letters or digits, whose UTF-8 length is unchanged by normalization.
_PLAIN_WORD = r"^ (?:[0-9A-Za-z]|\xC3[\x80-\xBF])+[,.]?$"

# UTF-8 lead bytes of letters, digits and other characters that cannot be whitespace.
_WORD_START = byte_table(r"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")
_ASCII_LETTER = byte_table(r"[A-Za-z]")
_CLAUSE_END = byte_table(r"[,.;:!?\n]")

# Pipeline steps, in tokenizer JSON format, unaffected by splitting at ``find_word_boundaries``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_TO_BYTES = {"type": "ByteLevel", "add_prefix_space": False}
_SPLITTING_STEPS = (
    _TO_BYTES | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NORMALIZING_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a word boundary mask over the byte offsets from 0 to ``len(data)`` inclusive.

    A boundary falls before a space that precedes a word, or between an ASCII letter and a
    clause-ending character.
    """
    is_word_start, is_letter, is_clause_end = (
        np.frombuffer(data.translate(table), bool)
        for table in (_WORD_START, _ASCII_LETTER, _CLAUSE_END)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_clause_end[1:]
    is_boundary[:-2] |= (
        np.frombuffer(data, np.uint8)[:-1] == ord(" ")
    ) & is_word_start[1:]
    return is_boundary


def splits_at_word_boundaries(definition: str) -> bool:
    """Return whether splitting at ``find_word_boundaries`` is known to preserve the token ids."""
    config = json.loads(definition)
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    model = config["model"]
    return (
        any(step.items() <= pre_tokenizers[0].items() for step in _SPLITTING_STEPS)
        and (
            len(pre_tokenizers) <= 2 and _TO_BYTES.items() <= pre_tokenizers[-1].items()
        )
        and all(step in _NORMALIZING_STEPS for step in normalizers)
        and model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "unk_token", "continuing_subword_prefix"))
        )
        and all(map(_is_split_safe, config.get("added_tokens", [])))
    )


def _is_split_safe(token: dict) -> bool:
    content = token["content"].encode()
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        depends_on_context
        or b" " in content
        or find_word_boundaries(b" " + content).any()
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the length in bytes of each byte-level token, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = [
        len(token.removesuffix(suffix)) for token in vocabulary
    ]
    return lengths


class TextEncoder:
    """Caching encoder that produces the same token ids as the underlying tokenizer.

    Falls back to encoding whole texts if splitting into words is not known to be safe.
    """

    def __init__(self, definition: str, by_words: bool) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        self._known = self._one_by_one(pa.array([], pa.binary()))
        self._widths = _token_byte_lengths(self._tokenizer)
        probe_ids = self._tokenizer.encode(" a", add_special_tokens=False).ids
        self._dropped_spaces = len(" a") - self._widths[probe_ids].sum()

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and counts per text."""
        data = b"".join(texts)
        text_offsets = offsets_from_lengths(list(map(len, texts)))
        is_boundary = (
            find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(
            np.frombuffer(data, np.uint8), word_offsets
        ).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        first_words = np.searchsorted(word_offsets, text_offsets)
        id_offsets = np.asarray(ids_per_word.offsets)[first_words].astype(np.int64)
        return (
            np.insert(np.asarray(ids_per_word.values), id_offsets[1:], end_id),
            np.diff(id_offsets) + 1,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any that are not cached."""
        if self._known.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newest entries, which tend to be the rarest words.
            self._known = self._known[: len(self._known) * 7 // 8]
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = self._encoded(words.filter(pc.invert(pc.is_in(words, hits["word"]))))
        is_cacheable = pc.less_equal(
            pc.binary_length(misses["word"]), _LONGEST_REMEMBERED
        )
        self._known = pa.concat_tables([self._known, misses.filter(is_cacheable)])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        lookup = pa.concat_tables([hits, misses])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _encoded(self, words: pa.Array) -> pa.Table:
        is_plain = pc.and_(pc.match_substring_regex(words, _PLAIN_WORD), self._by_words)
        non_plain = self._one_by_one(words.filter(pc.invert(is_plain)))
        return pa.concat_tables([self._in_sentences(words.filter(is_plain)), non_plain])

    def _in_sentences(self, words: pa.Array) -> pa.Table:
        """Encode concatenated words, then split the ids by word using token byte lengths."""
        sentence_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_SENTENCE), len(words)
        )
        sentences = pc.binary_join(
            pa.ListArray.from_arrays(sentence_offsets, words), b""
        )
        ids = pc.list_flatten(self._one_by_one(sentences)["ids"]).to_numpy()
        token_offsets = offsets_from_lengths(self._widths[ids])
        word_offsets = offsets_from_lengths(
            np.asarray(pc.binary_length(words)) - self._dropped_spaces
        )
        if token_offsets[-1] != word_offsets[-1]:
            return self._one_by_one(words)
        ids_per_word = pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )
        return pa.table({"word": words, "ids": ids_per_word})

    def _one_by_one(self, words: pa.Array) -> pa.Table:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = array("I"), [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.table(
            {"word": words, "ids": pa.ListArray.from_arrays(offsets, np.asarray(ids))}
        )


def encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize ``doc_id, text`` batches into blocks of document ids, token ids and token counts.

    The encoder is cached in the broadcast value so later tasks on the same worker can reuse it.
    """
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = TextEncoder(state["definition"], state["by_words"])
    for batch in batches:
        start = 0
        for texts in text_blocks(batch["text"], _BLOCK_BYTES):
            yield batch["doc_id"].slice(start, len(texts)), *state["encoder"].encode(
                texts, end_id
            )
            start += len(texts)


def coalesce_blocks(blocks: Iterator[tuple], min_tokens: int) -> Iterator[tuple]:
    """Merge consecutive ``encode_blocks`` outputs into blocks of at least ``min_tokens`` tokens.

    The last block may be smaller.
    """
    buffer: list[tuple] = []

    def flush() -> tuple:
        doc_ids, ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    for block in blocks:
        buffer.append(block)
        if sum(len(ids) for _, ids, _ in buffer) >= min_tokens:
            yield flush()
    if buffer:
        yield flush()
