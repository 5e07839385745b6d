"""Public tokenizer files, opened from their bytes so that executors need not have the files."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.words import WordCache, EncodedWords

# How text is cut before merging, for the vocabularies that come as .tiktoken rank files.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORDS_PER_CALL = 256
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

Encoder = Callable[[pa.StringArray], pa.ListArray]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` .json file, a SentencePiece .model file or a .tiktoken rank file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a local file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model", ".tiktoken"):
            raise ValueError(f"not a known kind of vocabulary file: {name}")
        return cls(path.suffix, path.read_bytes())

    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for; a control token stands for none."""
        if self.suffix == ".json":
            raise ValueError("pieces are only read from .model and .tiktoken files")
        if self.suffix == ".tiktoken":
            lines = sorted(
                map(bytes.split, self.content.splitlines()), key=lambda x: int(x[1])
            )
            return [base64.b64decode(piece) for piece, _ in lines]
        model = self._sentencepiece()

        def spelling(token: int) -> bytes:
            name = model.id_to_piece(token)
            if model.is_byte(token):
                return bytes([int(name[1:-1], 16)])
            is_text = not (model.is_control(token) or model.is_unknown(token))
            return name.replace("▁", " ").encode() if is_text else b""

        return [spelling(token) for token in range(model.vocab_size())]

    def text_encoder(self) -> Encoder:
        """A function from whole texts to their ids, without added special tokens.

        A vocabulary that drops white space encodes each distinct word only once. Punctuation that
        it parts from a word anyway is parted beforehand, which leaves fewer distinct words.
        """
        encode = self._open()
        spaced, one, two = encode(["one \n\ttwo", "one", "two"])
        if spaced != one + two:
            return lambda texts: pa.array(encode(texts.to_pylist()), TOKEN_IDS_TYPE)
        cache = WordCache(self.word_encoder())
        marks = (
            _word_boundary_punctuation(self._tokenizer())
            if self.suffix == ".json"
            else ""
        )

        def by_words(texts: pa.StringArray) -> pa.ListArray:
            if marks:
                texts = pc.replace_substring_regex(
                    texts, rf"([a-zà-ö])([{marks}])", r"\1 \2"
                )
            words = EncodedWords(texts)
            ids, bounds = words.expand(cache(words.distinct))
            return pa.ListArray.from_arrays(bounds, ids)

        return by_words

    def word_encoder(self) -> Encoder:
        """A function from words to the ids that each has in running text, after a space."""
        if self.suffix == ".json":
            encode = partial(_encode_concatenated, self._tokenizer())
        else:
            # SentencePiece puts a space before a text by itself.
            encode = partial(
                _encode_individually,
                self._open(),
                "" if self.suffix == ".model" else " ",
            )

        def encode_words(words: pa.StringArray) -> pa.ListArray:
            parts = batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
            return pa.chunked_array(map(encode, parts), TOKEN_IDS_TYPE).combine_chunks()

        return encode_words

    def _open(self) -> Callable[[list[str]], list[list[int]]]:
        """Each library is imported only for its own kind of file."""
        if self.suffix == ".model":
            return partial(self._sentencepiece().encode, num_threads=1)
        if self.suffix == ".json":
            encode = partial(
                self._tokenizer().encode_batch_fast, add_special_tokens=False
            )
            return lambda texts: [found.ids for found in encode(texts)]
        from tiktoken import Encoding

        ranks = {piece: rank for rank, piece in enumerate(self.pieces())}
        bpe = Encoding(
            "", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda texts: [bpe.encode_ordinary(text) for text in texts]

    def _tokenizer(self):
        from tokenizers import Tokenizer

        # A task has one core, and must not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_buffer(self.content)

    def _sentencepiece(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.content)


def _word_boundary_punctuation(tokenizer) -> str:
    """The ASCII punctuation, escaped, before which a word always ends."""
    special = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    cutter = tokenizer.pre_tokenizer
    return "".join(
        f"\\{mark}"
        for mark in punctuation
        if cutter is not None and mark not in special
        if all(
            cutter.pre_tokenize_str(f"a{mark}{rest}")[0][0] == "a"
            for rest in ("", "s", "1")
        )
    )


def _encode_individually(
    encode: Callable, space: str, words: Sequence[str]
) -> pa.ListArray:
    return pa.array(encode([space + word for word in words]), TOKEN_IDS_TYPE)


def _encode_concatenated(tokenizer, words: Sequence[str]) -> pa.ListArray:
    """Every text has a fixed cost, so the words go as one and are told apart by offset."""
    found = tokenizer.encode(" " + " ".join(words), add_special_tokens=False)
    word_ends = np.cumsum([len(word) + 1 for word in words])
    ends = np.searchsorted([end for _, end in found.offsets], word_ends, "right")
    return pa.ListArray.from_arrays(
        np.append(0, ends), pa.array(found.ids, TOKEN_IDS_TYPE.value_type)
    )
