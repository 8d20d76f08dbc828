"""Audio clips: WAV decoding, spectra, frames and dominant frequencies.

Binary decoding and FFTs run in Arrow-batched pandas functions with NumPy,
one clip or frame matrix at a time inside Spark tasks; framing, windowing and
band averages are Spark array and aggregate expressions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME = 2048
#: Clips that one task gets; Python may receive all of them in one batch.
CLIPS_PER_TASK = 64
#: Clips, and frames, that a task holds as numbers at once.
CLIPS_AT_ONCE = 16
FRAMES_AT_ONCE = 256
DECODED_SCHEMA = ("clip_id long, status string, sample_rate int, channels int, bits int, n_samples int, "
                  "samples array<double>")


def decode_wav(data: bytes) -> tuple | None:
    """(sample_rate, channels, bits, samples of channel 0 in [-1, 1]) or None when invalid.

    Chunks are walked from the RIFF header; the format chunk must be PCM with
    8- or 16-bit samples and the data chunk must be complete.
    """
    if data is None or len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        return None
    pos, fmt = 12, None
    while pos + 8 <= len(data):
        cid, size = data[pos:pos + 4], struct.unpack("<I", data[pos + 4:pos + 8])[0]
        body = pos + 8
        if body + size > len(data):
            return None
        if cid == b"fmt ":
            if size < 16:
                return None
            tag, channels, rate, _, _, bits = struct.unpack("<HHIIHH", data[body:body + 16])
            if tag != 1 or bits not in (8, 16) or channels < 1:
                return None
            fmt = (rate, channels, bits)
        elif cid == b"data":
            if fmt is None:
                return None
            rate, channels, bits = fmt
            width = bits // 8
            frames = size // (width * channels)
            raw = data[body:body + frames * width * channels]
            if bits == 8:
                x = np.frombuffer(raw, dtype=np.uint8).reshape(frames, channels)[:, 0].astype(np.float64)
                samples = x / 256.0 * 2.0 - 1.0
            else:
                x = np.frombuffer(raw, dtype="<i2").reshape(frames, channels)[:, 0].astype(np.float64)
                samples = x / 32768.0
            return rate, channels, bits, samples
        pos = body + size + (size & 1)
    return None


def _portions(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows, at most ``rows`` at once, so that a batch's results never lie in memory together."""
    for pdf in batches:
        for at in range(0, len(pdf), rows):
            yield pdf.iloc[at:at + rows]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _portions(batches, CLIPS_AT_ONCE):
        out = {"clip_id": [], "status": [], "sample_rate": [], "channels": [], "bits": [], "n_samples": [],
               "samples": []}
        for cid, wav in zip(pdf["clip_id"], pdf["wav"]):
            res = decode_wav(bytes(wav) if wav is not None else None)
            out["clip_id"].append(cid)
            if res is None:
                out["status"].append("invalid")
                for k in ("sample_rate", "channels", "bits", "n_samples", "samples"):
                    out[k].append(None)
            else:
                rate, channels, bits, samples = res
                out["status"].append("ok")
                out["sample_rate"].append(rate)
                out["channels"].append(channels)
                out["bits"].append(bits)
                out["n_samples"].append(len(samples))
                out["samples"].append(samples)
        frame = pd.DataFrame(out)
        for k in ("sample_rate", "channels", "bits", "n_samples"):
            frame[k] = frame[k].astype("Int32")
        yield frame


def read_wavs(clips: DataFrame) -> DataFrame:
    """Decodes each clip's WAV bytes; one row per clip with status 'ok' or 'invalid'.

    The clips are dealt to tasks of about equal size, so that more clips make
    more tasks and not larger ones, here and in the steps that follow.
    """
    tasks = max(1, -(-clips.count() // CLIPS_PER_TASK))
    return clips.select("clip_id", "wav").repartition(tasks).mapInPandas(_decode_batches, DECODED_SCHEMA)


def _spectrum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _portions(batches, CLIPS_AT_ONCE):
        mags = []
        for x in pdf["samples"]:
            x = np.asarray(x, dtype=np.float64)
            keep = len(x) // 2 - 1
            mags.append(np.abs(np.fft.rfft(x))[:keep] if keep > 0 else np.zeros(0))
        yield pd.DataFrame({"clip_id": pdf["clip_id"], "sample_rate": pdf["sample_rate"],
                            "n": pdf["n_samples"], "mags": mags})


def spectrum(decoded: DataFrame) -> DataFrame:
    """Magnitudes of the unnormalised DFT, bins 0 .. floor(N/2) - 2, one row per clip and bin."""
    ok = decoded.where((F.col("status") == "ok") & (F.col("n_samples") >= 4))
    arrays = ok.select("clip_id", "sample_rate", "n_samples", "samples").mapInPandas(
        _spectrum_batches, "clip_id long, sample_rate int, n int, mags array<double>")
    return arrays.select("clip_id", F.posexplode("mags").alias("bin", "magnitude"), "sample_rate", "n").select(
        "clip_id", F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * F.col("sample_rate") / F.col("n")).cast("double").alias("frequency"), "magnitude")


def band_features(spec: DataFrame, widths=(1000, 10000)) -> DataFrame:
    """Mean magnitude per clip, band width and band ``floor(frequency / width) * width``."""
    w = F.explode(F.array(*[F.lit(x) for x in widths])).alias("width")
    with_w = spec.select("clip_id", "frequency", "magnitude", w)
    band = (F.floor(F.col("frequency") / F.col("width")) * F.col("width")).cast("int")
    return with_w.groupBy("clip_id", F.col("width").cast("int").alias("width"), band.alias("band_hz")).agg(
        F.avg("magnitude").alias("mean_magnitude"), F.count(F.lit(1)).cast("int").alias("n_bins"))


def frame_signal(decoded: DataFrame, size: int = FRAME) -> DataFrame:
    """Whole non-overlapping frames of ``size`` samples times a Blackman window."""
    ok = decoded.where((F.col("status") == "ok") & (F.col("n_samples") >= size))
    # The clip is cut into frames first, so that no row carries more than its own frame.
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.col("n_samples") / size).cast("int") - 1), lambda i: F.slice("samples", i * size + 1, size))
    framed = ok.select("clip_id", "sample_rate", F.posexplode(cut).alias("frame_idx", "piece"))
    m = size - 1

    def window(x, i):
        return x * (F.lit(0.42) - F.lit(0.5) * F.cos(F.lit(2 * np.pi) * i / m)
                    + F.lit(0.08) * F.cos(F.lit(4 * np.pi) * i / m))

    return framed.select("clip_id", F.col("frame_idx").cast("int").alias("frame_idx"), "sample_rate",
                         F.transform("piece", window).alias("samples"))


def _peak_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _portions(batches, FRAMES_AT_ONCE):
        y = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["samples"]])
        n = y.shape[1]
        power = np.abs(np.fft.rfft(y, axis=1)) ** 2
        half = n // 2
        k = 1 + np.argmax(power[:, 1:half + 1], axis=1)
        peak = power[np.arange(len(k)), k]
        freq = np.full(len(k), np.nan)
        for r in range(len(k)):
            if peak[r] <= 0 or not power[r].any():
                continue
            kk = int(k[r])
            if kk >= half:
                freq[r] = kk * pdf["sample_rate"].iloc[r] / n
                continue
            a, b, c = power[r, kk - 1], power[r, kk], power[r, kk + 1]
            if a <= 0 or c <= 0:
                continue
            la, lb, lc = np.log(a), np.log(b), np.log(c)
            den = 2 * (2 * lb - la - lc)
            if den == 0:
                continue
            freq[r] = (kk + (lc - la) / den) * pdf["sample_rate"].iloc[r] / n
        yield pd.DataFrame({"clip_id": pdf["clip_id"].to_numpy(), "frame_idx": pdf["frame_idx"].to_numpy(),
                            "peak_bin": k.astype(np.int32),
                            "frequency": pd.Series(freq).astype(object).where(~np.isnan(freq), None)})


def dominant_frequency(frames: DataFrame) -> DataFrame:
    """Strongest non-DC bin of each frame, refined by a parabola through the log powers
    of its neighbours; NULL for silent frames or a log of zero."""
    return frames.select("clip_id", "frame_idx", "sample_rate", "samples").mapInPandas(
        _peak_batches, "clip_id long, frame_idx int, peak_bin int, frequency double")
