"""The JPEG writer, read back by Spark's image source."""

import numpy as np
import pytest

from moodlake.functions.jpeg import AC_LENGTHS, AC_SYMBOLS, encode_jpeg
from moodlake.plans.landing_reports import read_images


def scene(height, width, seed):
    """Invented pixels: a slope with a lighter patch and some noise."""
    rng = np.random.default_rng(seed)
    y, x = np.mgrid[:height, :width]
    base = np.stack([40 + 120 * x / width, 60 + 100 * y / height, 90 + 0 * x], axis=2)
    base[height // 4: height // 2, width // 4: width // 2] += 70
    return np.clip(base + rng.normal(0, 4, base.shape), 0, 255).astype(np.uint8)


def test_images_survive_a_round_trip(spark, tmp_path):
    noise = np.random.default_rng(3).integers(0, 256, (33, 70, 3)).astype(np.uint8)
    colour = {"a": scene(120, 160, 1), "b": scene(7, 5, 2), "c": scene(1, 1, 3), "d": noise, "e": np.zeros((16, 24, 3), np.uint8),
              "f": np.full((9, 9, 3), 255, np.uint8), "g": np.kron(np.eye(8)[..., None], np.full((8, 8, 3), 255)).astype(np.uint8)}
    images = colour | {k.upper(): v[..., 0] for k, v in colour.items()}
    for name, pixels in images.items():
        (tmp_path / f"{name}{len(pixels)}.jpg").write_bytes(encode_jpeg(pixels))
    rows = read_images(spark, str(tmp_path)).select("image.*").collect()
    assert len(rows) == len(images)
    for row in rows:
        want = images[row.origin.rsplit("/", 1)[1][0]]
        got = np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, row.nChannels)
        got = got[..., ::-1] if want.ndim == 3 else got[..., 0]
        assert got.shape == want.shape
        error = np.abs(got.astype(int) - want)
        assert error.mean() < 4 and abs(got.mean() - want.mean()) < 1


def test_symbols_and_code_words_agree():
    assert len(AC_SYMBOLS) == len(set(AC_SYMBOLS)) == sum(AC_LENGTHS) == 162


def test_sizes_a_jpeg_cannot_hold_are_refused():
    with pytest.raises(ValueError):
        encode_jpeg(np.zeros((0, 4), np.uint8))
