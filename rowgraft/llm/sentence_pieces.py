"""Encode and decode text columns with a SentencePiece model, without a shuffle."""

from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column
from rowgraft.io.location import PathLike
from rowgraft.llm.arrays import from_list_array
from rowgraft.llm.fragments import read_vocabulary
from rowgraft.llm.piece_model import SentencePieceModel
from rowgraft.llm.tasks import Columns, add_columns
from rowgraft.llm.texts import sanitize_text

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_texts(
    df: DataFrame,
    model: PathLike | None = None,
    *,
    text: str = "text",
    decode: bool = False
) -> DataFrame:
    """Replace the text column with ``token_ids``, without adding BOS or EOS tokens.

    With ``decode``, also add a ``decoded`` column with the round-tripped text. It equals the input,
    except that U+2581, which the model uses to represent a space, decodes to a space.

    Null or empty text produces no ids. Texts are never truncated. Each input row produces one
    output row, including duplicates. Other columns are preserved unless an output column has the
    same name. Empty input returns no rows.
    """
    model_broadcast = _broadcast_model(df, model)

    def encode(texts: pa.Array) -> Columns:
        ids = model_broadcast.value.encode(texts)
        return [ids, _decode_batch(model_broadcast.value, ids)] if decode else [ids]

    schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return add_columns(df, sanitize_text(text), encode, schema, drop=[text])


def decode_ids(
    df: DataFrame, model: PathLike | None = None, *, ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from each row's token ids.

    A null or empty array decodes to an empty string. An array containing a null or an
    out-of-vocabulary id decodes to null. Each invalid UTF-8 byte decodes to U+FFFD.
    """
    model_broadcast = _broadcast_model(df, model)
    token_ids = F.transform(
        column(ids).cast("array<long>"), lambda id_: F.coalesce(id_, F.lit(-1))
    )
    return add_columns(
        df,
        token_ids,
        lambda id_lists: [_decode_batch(model_broadcast.value, id_lists)],
        "decoded string",
    )


def _broadcast_model(df: DataFrame, path: PathLike | None) -> Broadcast:
    spark = df.sparkSession
    return spark.sparkContext.broadcast(
        SentencePieceModel(read_vocabulary(spark, path, DEFAULT_MODEL))
    )


def _decode_batch(
    model: SentencePieceModel, id_lists: pa.ListArray
) -> list[str | None]:
    ids, offsets = from_list_array(id_lists)
    in_vocabulary = (ids >= 0) & (ids < len(model))
    return [
        (
            model.decode(ids[start:end].tolist())
            if in_vocabulary[start:end].all()
            else None
        )
        for start, end in pairwise(offsets)
    ]
