"""A tiny ONNX test model with a transformer interface and random weights.

Each hidden state is the sum of the token embedding, the token type embedding and the mean embedding
of the unmasked tokens. Every input therefore affects the output, and the vectors differ by token.
"""

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

FLOAT, INTEGER, DOUBLE = 1, 7, 11


def _varint(value):
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _varint(high_bits) if high_bits else bytes([low_bits])
    )


def _encode_message(*fields):
    """Encode a protobuf message from (onnx.proto field number, value) pairs."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _varint(field_number * 8) + _varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += _varint(field_number * 8 + 2) + _varint(len(payload)) + payload
    return encoded


def _node(output, op_type, *inputs, to=None):
    attributes = [(5, _encode_message((1, "to"), (3, to), (20, 2)))] if to else []
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attributes
    )


def _constant(name, array):
    data_type = DOUBLE if array.dtype == float else INTEGER
    return 5, _encode_message(
        *((1, n) for n in array.shape), (2, data_type), (8, name), (9, array.tobytes())
    )


def _value_info(field_number, name, elem_type):
    return field_number, _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


class TinyTransformer:
    def __init__(self, model_dir, vocabulary, width):
        self.folder = str(model_dir)
        self.ids = {
            token: n for n, token in enumerate(["[UNK]", "[CLS]", "[SEP]", *vocabulary])
        }
        rng = np.random.default_rng(5)
        self.words = rng.normal(size=(len(self.ids), width))
        self.types = rng.normal(size=(2, width))
        graph = _encode_message(
            _node("own", "Gather", "words", "input_ids"),
            _node("typed", "Gather", "types", "token_type_ids"),
            _node("mask", "Gather", "weights", "attention_mask"),
            _node("seen", "Mul", "own", "mask"),
            _node("total", "ReduceSum", "seen", "token_axis"),
            _node("count", "ReduceSum", "mask", "token_axis"),
            _node("context", "Div", "total", "count"),
            _node("mixed", "Sum", "own", "typed", "context"),
            _node("states", "Cast", "mixed", to=FLOAT),
            (2, "tiny"),
            _constant("words", self.words),
            _constant("types", self.types),
            _constant("weights", np.array([[0.0], [1.0]])),
            _constant("token_axis", np.array([1])),
            *(
                _value_info(11, name, INTEGER)
                for name in ("input_ids", "attention_mask", "token_type_ids")
            ),
            _value_info(12, "states", FLOAT),
        )
        (model_dir / "model.onnx").write_bytes(
            _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
        )
        tokenizer = Tokenizer(models.WordLevel(self.ids, "[UNK]"))
        tokenizer.normalizer = normalizers.Lowercase()
        tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
        tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
        tokenizer.save(str(model_dir / "tokenizer.json"))

    def first_state(self, tokens):
        """Return the expected [CLS] state, truncating to 512 tokens including [CLS] and [SEP]."""
        input_ids = [1, *(self.ids.get(token, 0) for token in tokens[:510]), 2]
        return self.words[1] + self.types[0] + self.words[input_ids].mean(axis=0)
