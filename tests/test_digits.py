"""Digit file decoding against a plain reading of the bytes, and the text round trip."""

import gzip
import os
import struct
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from featurekit.plans import digits
from featurekit.sources import idx

from data_folders import data_dir


def brute_force_decode(folder):
    """Read every file pair directly with struct and numpy."""
    t = pq.read_table(os.path.join(folder, "digit_files.parquet")).to_pylist()
    by_key = {}
    for f in t:
        name = f["file_name"]
        data = gzip.decompress(f["content"]) if name.endswith(".gz") else f["content"]
        base = name[:-3] if name.endswith(".gz") else name
        kind = "images" if base.endswith("-images-idx3-ubyte") else "labels"
        stem = base.rsplit("-", 3)[0]
        by_key.setdefault((f["split"], stem), {})[kind] = data
    out = {}
    for (split, stem), pair in by_key.items():
        im, lb = pair.get("images"), pair.get("labels")
        if im is None or lb is None:
            continue
        m1, n1, r, c = struct.unpack(">IIII", im[:16])
        m2, n2 = struct.unpack(">II", lb[:8])
        if (m1, m2, r, c) != (2051, 2049, 28, 28) or n1 != n2:
            continue
        if len(im) != 16 + 784 * n1 or len(lb) != 8 + n2:
            continue
        labels = list(lb[8:])
        if labels and max(labels) > 9:
            continue
        pix = np.frombuffer(im, np.uint8, offset=16).reshape(n1, 784)
        for i in range(n1):
            out[(split, stem, i)] = (labels[i], pix[i].tolist())
    return out


def test_ingest_matches_plain_decoding(spark):
    d = data_dir("sf0.01")
    want = brute_force_decode(d)
    got = {(r.split, r.stem, r.record): (r.label, list(r.pixels))
           for r in digits.digit_file_ingest(spark, d).collect()}
    assert got == want
    assert len(want) > 0


def test_cut_short_pair_is_quarantined(spark):
    d = data_dir("sf0.01")
    folder = digits.decode_and_store(spark, d)
    reasons = digits.quarantine(spark, folder).collect()
    assert reasons and all(r.reason for r in reasons)


def test_check_pair_rejects_bad_headers():
    labels = struct.pack(">II", 2049, 1) + bytes([3])
    image = struct.pack(">IIII", 2051, 1, 28, 28) + bytes(784)
    assert idx.check_pair(image, labels) == (1, None)
    assert idx.check_pair(image[:-1], labels)[1] is not None
    assert idx.check_pair(image, struct.pack(">II", 2049, 1) + bytes([12]))[1] is not None
    assert idx.check_pair(None, labels)[1] is not None


def test_text_round_trip(spark, scratch):
    d = data_dir("sf0.001")
    images = digits.digit_file_ingest(spark, d)
    lines = digits.text_lines(images)
    path = os.path.join(scratch, "text")
    digits.write_text(lines, path)
    raw = open([os.path.join(dp, f) for dp, _, fs in os.walk(path) for f in fs
                if f.startswith("part-")][0], "rb").read()
    assert b"\r\n" in raw and b"\n\n" not in raw
    back = digits.read_pixel_text(spark, path).collect()
    want = sorted((r.split, r.label, tuple(v / 256 for v in r.pixels)) for r in images.collect())
    assert sorted((r.split, r.label, tuple(r.pixels)) for r in back) == want


def test_mapping_images_takes_little_more_than_its_result():
    images = pd.Series(list(np.random.default_rng(2).random((4000, 784))))
    features = digits.random_fourier_features(512, 0.01).func
    tracemalloc.start()
    found = features(images)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4000 and peak < 1.5 * 4000 * 512 * 8
