"""Chat template whose loss mask covers exactly the text to train on.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each marker is a single token,
so no token straddles a text boundary. Within a role or text, ``<|`` is escaped as ``<\\|``, and an
already escaped sequence gains another backslash. This is lossless and prevents marker injection.
"""

import json
import re
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowgraft.errors import ConfigurationError
from rowgraft.llm.arrays import from_list_array, run_offsets, to_list_array
from rowgraft.llm.byte_level import HuggingFaceEncoder, is_plain_byte_level

START, SEPARATOR, END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_CONTROL_PREFIX_PATTERN = re.compile(r"<(?=\\*\|)")
_ESCAPED_CONTROL_PREFIX_PATTERN = re.compile(r"<\\(?=\\*\|)")


class Turn(NamedTuple):
    """A single chat message: the speaker's role and the text."""

    role: str
    text: str


class FormattedConversation(NamedTuple):
    """A rendered conversation with its token ids and per-token loss mask."""

    text: str
    token_ids: np.ndarray
    loss_mask: np.ndarray


def escape(text: str) -> str:
    """Escape ``<|`` so that the text cannot contain a special token."""
    return _CONTROL_PREFIX_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED_CONTROL_PREFIX_PATTERN.sub("<", text)


class ChatTemplate:
    """Chat template for a byte-level tokenizer. Missing markers are assigned the next free ids."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        special_tokens = (
            token for token in config.get("added_tokens", []) if token.get("special")
        )
        if not is_plain_byte_level(config) or any(
            "<|" not in token["content"] for token in special_tokens
        ):
            raise ConfigurationError(
                "Chats need a byte-level tokenizer that leaves text as it is, "
                "and whose special tokens have the form <|name|>"
            )
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.add_special_tokens(list(MARKERS))
        self._marker_ids = [tokenizer.token_to_id(marker) for marker in MARKERS]
        self._encoder = HuggingFaceEncoder(tokenizer.to_str().encode())

    def format(
        self, turns: Sequence[Turn], loss_roles: Collection[str], learn_end: bool
    ) -> FormattedConversation:
        """Format a single conversation. See :meth:`format_all`."""
        texts, ids, masks = self.format_all([turns], loss_roles, learn_end)
        return FormattedConversation(
            texts[0].as_py(), from_list_array(ids)[0], from_list_array(masks)[0]
        )

    def format_all(
        self,
        conversations: Sequence[Sequence[Turn]],
        loss_roles: Collection[str],
        learn_end: bool,
    ) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
        """Render and encode conversations in one pass, with a loss mask over ``loss_roles`` turns.

        Spans and offsets are byte positions in the concatenation of all conversations.
        """
        rendered = []
        span_offsets = []
        total_bytes = 0
        end_marker = END.encode()
        for turns in conversations:
            segments = []
            for role, text in turns:
                header = f"{START}{escape(role)}{SEPARATOR}".encode()
                body = escape(text).encode()
                start = total_bytes + len(header)
                total_bytes = start + len(body) + len(end_marker)
                segments += [header, body, end_marker]
                if role in loss_roles:
                    span_offsets += [
                        start,
                        total_bytes if learn_end else start + len(body),
                    ]
            rendered.append(b"".join(segments))
        texts = pa.array(rendered, pa.string())
        encoded = self._encoder.encode(texts)

        # Every span starts and ends at a marker, so it is aligned with token boundaries.
        ids, row_offsets = from_list_array(encoded)
        token_offsets = np.searchsorted(
            self._encoder.offsets(ids), [0, *span_offsets, total_bytes]
        )
        mask = np.repeat(
            np.arange(len(token_offsets) - 1) % 2 == 1, np.diff(token_offsets)
        )
        return texts, encoded, to_list_array(mask, row_offsets)

    def turns(self, token_ids: np.ndarray) -> list[Turn]:
        """Decode token ids back into turns."""
        marker_positions = (
            np.flatnonzero(token_ids == marker_id) for marker_id in self._marker_ids
        )
        return [
            Turn(
                self._text(token_ids[start + 1 : sep]),
                self._text(token_ids[sep + 1 : end]),
            )
            for start, sep, end in zip(*marker_positions, strict=True)
        ]

    def loss_text(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Return the unescaped text of all tokens selected by the loss mask."""
        loss_spans = (
            span for span in pairwise(run_offsets(loss_mask)) if loss_mask[span[0]]
        )
        return "".join(self._text(token_ids[start:end]) for start, end in loss_spans)

    def _text(self, token_ids: np.ndarray) -> str:
        return unescape(self._encoder.decode(token_ids))
