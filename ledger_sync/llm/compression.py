"""Measure a text's overlap with a Zstandard dictionary by its compressed size."""

from collections.abc import Sequence

import numpy as np
import zstandard

# Zstandard misses matches in short inputs because it sizes its hash table by the input and skips the last bytes. It
# also leaves a block uncompressed unless it shrinks enough. Trailing spaces work around all of this at a constant cost.
_PADDING = b" " * 4096


class CompressionMeter:
    """Measures compressed sizes of short inputs. Literal entropy coding is off, so only repeated strings save bytes."""

    def __init__(self, dictionary: bytes = b"", min_match: int = 5) -> None:
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=min_match,
            hash_log=17,
            window_log=20,
        )
        # Zstandard sizes its hash table by the dictionary, so zero-pad short ones to leave room for every string.
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary.center(1 << 16, b"\0"), zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        ).compress

    def sizes(self, inputs: Sequence[bytes]) -> np.ndarray:
        compress = self._compress
        return np.array(
            [len(compress(content + _PADDING)) for content in inputs], np.int64
        )
