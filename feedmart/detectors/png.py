"""A NumPy decoder for non-interlaced 8-bit RGB PNG files, for executors without an imaging library."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from feedmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

# From the PNG specification: the signature plus the start of the IHDR chunk, and the last five IHDR bytes
# for bit depth 8, colour type RGB, deflate, adaptive filtering and no interlace.
_PNG_HEADER_PREFIX = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
_RGB8_IHDR_FIELDS = bytes([8, 2, 0, 0, 0])
_NUM_FILTER_TYPES = 5
_BATCH_BYTES = 8 * 2**20


def decode_png_batches(
    files: Sequence[bytes],
) -> Iterator[tuple[Sequence[int], np.ndarray]]:
    """Yield batches of same-sized images as (indices into `files`, pixels[image, y, x, channel]).

    Files that are corrupt, truncated or in an unsupported format are skipped.
    """
    pending_by_shape = defaultdict(list)
    buffered_bytes = 0
    for index, content in enumerate(files):
        scanlines = _read_scanlines(content)
        if scanlines is not None:
            pending_by_shape[scanlines.shape].append((index, scanlines))
            buffered_bytes += scanlines.nbytes
        if buffered_bytes >= _BATCH_BYTES or index == len(files) - 1:
            for group in pending_by_shape.values():
                indices, batch = zip(*group)
                yield indices, _unfilter_scanlines(np.stack(batch))
            pending_by_shape = defaultdict(list)
            buffered_bytes = 0


def _read_scanlines(content: bytes) -> np.ndarray | None:
    """Return the scanlines, each prefixed with its filter type, or None unless every chunk through IEND is valid."""
    if (
        not content.startswith(_PNG_HEADER_PREFIX)
        or content[24:29] != _RGB8_IHDR_FIELDS
    ):
        return None
    width, height = struct.unpack_from(">II", content, 16)
    expected_size = height * (1 + 3 * width)
    offset = 8
    idat_chunks = []
    chunk_type = b""
    try:
        while chunk_type != b"IEND":
            length, chunk_type = struct.unpack_from(">I4s", content, offset)
            end = offset + 8 + length
            if (zlib.crc32(content[offset + 4 : end]),) != struct.unpack_from(
                ">I", content, end
            ):
                return None
            if chunk_type == b"IDAT":
                idat_chunks.append(content[offset + 8 : end])
            offset = end + 4
        stream = zlib.decompressobj()
        data = stream.decompress(b"".join(idat_chunks), expected_size + 1)
    except (struct.error, zlib.error, OverflowError):
        return None
    if (
        not (width and height and stream.eof and len(data) == expected_size)
        or max(data[:: 1 + 3 * width]) >= _NUM_FILTER_TYPES
    ):
        return None
    return np.frombuffer(data, np.uint8).reshape(height, -1)


def _unfilter_scanlines(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters for a batch of images.

    Each pixel is predicted from its left, upper and upper-left neighbours, so reconstruction can be vectorized over
    each anti-diagonal and across all images. With zero padding, an anti-diagonal is a strided slice.
    """
    batch_size = len(scanlines)
    height = scanlines.shape[1]
    width = scanlines.shape[2] // 3
    filters = scanlines[:, :, 0].T[:, None, :]
    sub, up, average, paeth = (
        np.ascontiguousarray(filters == filter_type, np.int16)
        for filter_type in range(1, _NUM_FILTER_TYPES)
    )
    pixels = np.zeros((height + 1, width + 1, 3, batch_size), np.int16)
    pixels[1:, 1:] = np.moveaxis(
        scanlines[:, :, 1:].reshape(batch_size, height, width, 3), 0, -1
    )
    flat = pixels.reshape(-1, 3, batch_size)
    offsets = (0, 1, width + 1, width + 2)
    for diagonal in range(height + width - 1):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        first, last = (
            width * (row + 1) + diagonal + 2 for row in (rows.start, rows.stop - 1)
        )
        current, left, above, upper_left = (
            flat[first - offset : last - offset + 1 : width] for offset in offsets
        )
        dist_left = abs(above - upper_left)
        dist_above = abs(left - upper_left)
        dist_upper_left = abs(left + above - 2 * upper_left)
        nearest = upper_left + (dist_above <= dist_upper_left) * (above - upper_left)
        nearest += (dist_left <= np.minimum(dist_above, dist_upper_left)) * (
            left - nearest
        )
        current += (
            sub[rows] * left
            + up[rows] * above
            + average[rows] * ((left + above) >> 1)
            + paeth[rows] * nearest
        )
        current &= 0xFF
    return np.moveaxis(pixels[1:, 1:].astype(np.uint8), -1, 0)
