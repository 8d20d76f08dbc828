"""Audio jobs over stored WAV clips: decoding, spectra, band features, windowed
frames and dominant frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import audio as au
from carelens.sources.tables import read_table


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.read_wavs(read_table(spark, data_dir, "audio_clips"))


def wav_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir)


def clip_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.spectrum(decoded(spark, data_dir))


def audio_band_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.band_features(clip_spectrum(spark, data_dir))


def audio_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.frame_signal(decoded(spark, data_dir)).drop("sample_rate")


def audio_dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.dominant_frequency(au.frame_signal(decoded(spark, data_dir)))
