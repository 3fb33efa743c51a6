"""Serialize integer arrays into one binary value, which is far cheaper to store and shuffle than a row per integer."""

import numpy as np
import zstandard


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize each array at its minimum byte width, split into byte planes for better compression."""
    header, byte_planes = [len(arrays)], []
    for array in arrays:
        values = np.ascontiguousarray(array, "<i8")
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        header += len(values), byte_width
        byte_planes += (
            values.view(np.uint8)[byte_index::8].copy()
            for byte_index in range(byte_width)
        )
    buffers = [np.array(header, "<u4"), *byte_planes]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(buffer.nbytes for buffer in buffers)
    )
    # Flush each buffer as a separate block so that even short ones get their own entropy coding.
    blocks = [
        compressor.compress(buffer)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for buffer in buffers
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_arrays` into int64 arrays."""
    data = zstandard.decompress(packed)
    num_arrays = int.from_bytes(data[:4], "little")
    arrays, offset = [], 4 + 8 * num_arrays
    for length, byte_width in (
        np.frombuffer(data, "<u4", 2 * num_arrays, 4).reshape(num_arrays, 2).tolist()
    ):
        arrays.append(np.zeros(length, "<i8"))
        for byte_index in range(byte_width):
            arrays[-1].view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
    return arrays
