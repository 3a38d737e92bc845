"""The token-id format: exact round trips and damaged blocks."""

import numpy as np
import pytest

from folioscope.llm.codec import block_size, decode_block, encode_block


@pytest.mark.parametrize("count", [1, 2, 249, 251, 5000, 120_000])
def test_blocks_round_trip(count):
    draw = np.random.default_rng(count)
    for ids in (draw.integers(0, 49_000, count), np.minimum(draw.zipf(1.3, count), 48_999), np.arange(count) % 7, np.zeros(count, int)):
        block = encode_block(ids, 49_000)
        assert block_size(block) == len(block)
        assert (decode_block(b"ab" + block, 2) == ids).all()


def test_repeated_ids_are_compressed():
    assert len(encode_block(np.tile(np.arange(50), 400), 50_000)) < 20_000


def test_damage_is_noticed():
    block = bytearray(encode_block(np.arange(3000), 5000))
    block[-200] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(block))
