"""A small baseline JPEG writer for grey and colour pixels (ITU-T T.81), working on whole arrays."""

from __future__ import annotations

import numpy as np

# How many code words there are of each length from 1 to 16 bits, for DC and AC symbols.
DC_LENGTHS = [0, 1, 5, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]
AC_LENGTHS = [0, 2, 1, 3, 3, 2, 4, 3, 5, 5, 4, 4, 0, 0, 1, 125]
# An AC symbol is 16 * (zeros before the value) + (bits of the value). Short runs of small values come most often.
END_OF_BLOCK, SIXTEEN_ZEROS = 0x00, 0xF0
DC_SYMBOLS = [2, 3, 1, 0, 4, 5, 6, 7, 8, 9, 10, 11]
AC_SYMBOLS = sorted([END_OF_BLOCK, SIXTEEN_ZEROS, *(16 * run + bits for run in range(16) for bits in range(1, 11))],
                    key=lambda s: (0 if s == END_OF_BLOCK else 12 if s == SIXTEEN_ZEROS else (s >> 4) + 2 * (s & 15), s))

_AT = np.arange(8)
_COSINES = np.cos((2 * _AT[None, :] + 1) * _AT[:, None] * np.pi / 16) * np.where(_AT == 0, np.sqrt(1 / 8), 0.5)[:, None]
# Finer steps for coarse structure: 2 for the mean, up to 16 for the finest detail.
STEPS = 2 + _AT[:, None] + _AT[None, :]
ZIGZAG = np.array(sorted(range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8)))


def _codes(lengths: list[int], symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Code word and its length for every symbol, counted up from the shortest."""
    words, sizes = np.zeros(256, np.int64), np.zeros(256, np.int64)
    word, left = 0, iter(symbols)
    for size, count in enumerate(lengths, 1):
        for _ in range(count):
            symbol = next(left)
            words[symbol], sizes[symbol] = word, size
            word += 1
        word *= 2
    return words, sizes


DC_CODES, AC_CODES = _codes(DC_LENGTHS, DC_SYMBOLS), _codes(AC_LENGTHS, AC_SYMBOLS)


def _blocks(plane: np.ndarray) -> np.ndarray:
    """The quantised frequencies of each 8 x 8 block in zigzag order; edges are filled up with their last pixels."""
    height, width = plane.shape
    plane = np.pad(plane, ((0, -height % 8), (0, -width % 8)), mode="edge") - 128.0
    rows, columns = plane.shape[0] // 8, plane.shape[1] // 8
    # Down the columns of a whole row of blocks at once, then along the lines of all blocks.
    waves = (_COSINES @ plane.reshape(rows, 8, -1)).reshape(-1, 8) @ _COSINES.T
    tiles = waves.reshape(rows, 8, columns, 8).swapaxes(1, 2)
    return np.rint(tiles / STEPS).astype(np.int64).reshape(-1, 64)[:, ZIGZAG]


def _with_value(codes: tuple[np.ndarray, np.ndarray], symbol: np.ndarray, value: np.ndarray, bits: np.ndarray):
    """Code words followed by the bits of their values, negative ones less one."""
    return (codes[0][symbol] << bits) | np.where(value < 0, value + (1 << bits) - 1, value), codes[1][symbol] + bits


def _scan(blocks: np.ndarray, parts: int) -> bytes:
    """The entropy-coded data of ``blocks``, whose colour parts take turns."""
    dc = blocks[:, 0].reshape(-1, parts)
    dc = np.diff(dc, axis=0, prepend=0).ravel()
    bits = np.frexp(np.abs(dc))[1].astype(np.int64)
    pieces = [(np.arange(len(blocks)) * 1024, *_with_value(DC_CODES, bits, dc, bits))]
    block, at = np.divmod(np.flatnonzero(blocks[:, 1:] != 0), 63)
    at += 1
    value = blocks[block, at]
    first = np.diff(block, prepend=-1) != 0
    run = at - np.where(first, 0, np.roll(at, 1)) - 1
    bits = np.frexp(np.abs(value))[1].astype(np.int64)
    place = block * 1024 + at * 8
    pieces.append((place, *_with_value(AC_CODES, 16 * (run % 16) + bits, value, bits)))
    for n in (1, 2, 3):  # of 16 zeros each
        long = place[run >= 16 * n] - n
        pieces.append((long, np.full(len(long), AC_CODES[0][SIXTEEN_ZEROS]), np.full(len(long), AC_CODES[1][SIXTEEN_ZEROS])))
    short = np.flatnonzero(blocks[:, 63] == 0)
    pieces.append((short * 1024 + 1023, np.full(len(short), AC_CODES[0][END_OF_BLOCK]), np.full(len(short), AC_CODES[1][END_OF_BLOCK])))
    place, words, sizes = (np.concatenate(x) for x in zip(*pieces))
    order = np.argsort(place, kind="stable")
    words, sizes = words[order], sizes[order]
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(ends[-1]) - 1
    stream = (np.repeat(words, sizes) >> left & 1).astype(np.uint8)
    stream = np.append(stream, np.ones(-len(stream) % 8, np.uint8))
    return np.packbits(stream).tobytes().replace(b"\xff", b"\xff\x00")


def _segment(marker: int, data: bytes) -> bytes:
    return bytes([0xFF, marker]) + (len(data) + 2).to_bytes(2, "big") + data


def encode_jpeg(pixels: np.ndarray) -> bytes:
    """A JPEG file of grey pixels (height x width) or red, green and blue ones (height x width x 3)."""
    height, width = pixels.shape[:2]
    if not 0 < height < 65536 or not 0 < width < 65536:
        raise ValueError(f"a JPEG cannot hold {width} x {height} pixels")
    planes = [pixels.astype(float)]
    if pixels.ndim == 3:
        red, green, blue = np.moveaxis(planes[0], 2, 0)
        bright = 0.299 * red + 0.587 * green + 0.114 * blue
        planes = [bright, (blue - bright) / 1.772 + 128, (red - bright) / 1.402 + 128]
    parts = len(planes)
    blocks = np.stack([_blocks(p) for p in planes], axis=1).reshape(-1, 64)
    numbers = range(1, parts + 1)
    return b"".join([
        b"\xff\xd8", _segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
        _segment(0xDB, bytes([0, *STEPS.ravel()[ZIGZAG].tolist()])),
        _segment(0xC0, bytes([8, *height.to_bytes(2, "big"), *width.to_bytes(2, "big"), parts, *(b for n in numbers for b in (n, 0x11, 0))])),
        _segment(0xC4, bytes([0x00, *DC_LENGTHS, *DC_SYMBOLS])), _segment(0xC4, bytes([0x10, *AC_LENGTHS, *AC_SYMBOLS])),
        _segment(0xDA, bytes([parts, *(b for n in numbers for b in (n, 0)), 0, 63, 0])), _scan(blocks, parts), b"\xff\xd9"])
