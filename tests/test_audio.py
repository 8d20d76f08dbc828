import io
import wave

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelens.operators import audio as au
from carelens.plans import audio


def _wav(samples, rate=8000, bits=16, channels=1):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(bits // 8)
        w.setframerate(rate)
        if bits == 16:
            data = (np.clip(samples, -1, 1 - 1 / 32768) * 32768).astype("<i2")
        else:
            data = ((np.clip(samples, -1, 1 - 1 / 128) + 1) / 2 * 256).astype(np.uint8)
        if channels > 1:
            data = np.repeat(data[:, None], channels, axis=1).reshape(-1)
        w.writeframes(data.tobytes())
    return buf.getvalue()


def test_sine_peak(spark):
    # A made-up 440 Hz tone and a silent clip.
    t = np.arange(8000) / 8000
    rows = [(1, _wav(0.5 * np.sin(2 * np.pi * 440 * t))), (2, _wav(np.zeros(4096))),
            (3, _wav(0.5 * np.sin(2 * np.pi * 440 * t), bits=8, channels=2)), (4, b"RIFF\x00\x00")]
    clips = spark.createDataFrame(rows, "clip_id long, wav binary")
    dec = au.read_wavs(clips)
    status = {r.clip_id: (r.status, r.bits, r.channels) for r in dec.collect()}
    assert status[4][0] == "invalid" and status[3] == ("ok", 8, 2)
    peaks = au.dominant_frequency(au.frame_signal(dec)).collect()
    tone = [r for r in peaks if r.clip_id == 1]
    assert tone[0].peak_bin == 113 and tone[0].frequency == pytest.approx(439.98, abs=0.05)
    assert all(r.frequency is None for r in peaks if r.clip_id == 2)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_spectrum_matches_direct_dft(spark, request, folder):
    d = request.getfixturevalue(folder)
    dec = audio.wav_decode(spark, d).where("status = 'ok'").orderBy("clip_id").limit(2).collect()
    spec = {(r.clip_id, r.bin): r for r in audio.clip_spectrum(spark, d).collect()}
    for clip in dec:
        x = np.asarray(clip.samples)
        n = len(x)
        for k in (0, 1, n // 2 - 2):
            direct = abs(np.sum(x * np.exp(-2j * np.pi * k * np.arange(n) / n)))
            assert spec[(clip.clip_id, k)].magnitude == pytest.approx(direct, rel=1e-6, abs=1e-6)
            assert spec[(clip.clip_id, k)].frequency == pytest.approx(k * clip.sample_rate / n)
        assert sum(1 for key in spec if key[0] == clip.clip_id) == n // 2 - 1


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_decode_matches_wave_module(spark, request, folder):
    d = request.getfixturevalue(folder)
    raw = {r["clip_id"]: r["wav"] for r in pq.read_table(f"{d}/audio_clips.parquet").to_pylist()}
    for r in audio.wav_decode(spark, d).collect():
        try:
            with wave.open(io.BytesIO(raw[r.clip_id])) as w:
                ch, width, rate, n = w.getnchannels(), w.getsampwidth(), w.getframerate(), w.getnframes()
                frames = w.readframes(n)
            ok = width in (1, 2) and len(frames) == n * ch * width
        except (wave.Error, EOFError):
            ok = False
        if not ok:
            assert r.status == "invalid"
            continue
        assert r.status == "ok" and (r.sample_rate, r.channels, r.bits) == (rate, ch, width * 8)
        dt = np.uint8 if width == 1 else "<i2"
        x = np.frombuffer(frames, dtype=dt).reshape(-1, ch)[:, 0].astype(float)
        want = x / 256 * 2 - 1 if width == 1 else x / 32768
        np.testing.assert_allclose(r.samples, want)


def test_frames_and_bands(spark, sf01):
    dec = audio.wav_decode(spark, sf01).where("status = 'ok'").collect()
    frames = {(r.clip_id, r.frame_idx): r.samples for r in audio.audio_frames(spark, sf01).collect()}
    win = np.blackman(2048)
    for clip in dec:
        n_frames = len(clip.samples) // 2048
        assert sum(1 for k in frames if k[0] == clip.clip_id) == n_frames
        if n_frames:
            np.testing.assert_allclose(frames[(clip.clip_id, 0)], np.asarray(clip.samples[:2048]) * win, atol=1e-12)
    bands = audio.audio_band_features(spark, sf01).groupBy("clip_id", "width").sum("n_bins").collect()
    bins = {c.clip_id: len(c.samples) // 2 - 1 for c in dec}
    assert all(r["sum(n_bins)"] == bins[r.clip_id] for r in bands)


def test_clips_are_decoded_and_transformed_a_few_at_a_time():
    wav = _wav(np.linspace(-1, 1, 64))
    decoded = list(au._decode_batches(iter([pd.DataFrame({"clip_id": range(100), "wav": [wav] * 100})])))
    spectra = list(au._spectrum_batches(iter([pd.concat(decoded)])))
    for parts in (decoded, spectra):
        assert max(map(len, parts)) <= au.CLIPS_AT_ONCE
        assert [i for part in parts for i in part["clip_id"]] == list(range(100))


def test_more_clips_make_more_tasks_not_larger_ones(spark):
    # Made-up bytes that are no WAV files.
    clips = spark.createDataFrame([(i, b"no clip") for i in range(1000)], "clip_id long, wav binary").coalesce(1)
    sizes = [r["count"] for r in au.read_wavs(clips).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= au.CLIPS_PER_TASK + 1
