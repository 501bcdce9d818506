"""Sensor jobs against their oracle SQL at scale 0.01 and on the odd tables."""

import pytest

from tramair.plans import sensors
from tramair.plans import forecasting, incremental
from tramair.plans import sensors_sql as S

from compare import assert_same_rows

CASES = [
    (sensors.sensor_sets, S.SENSOR_SETS_SQL),
    (sensors.normalize_measures, S.NORMALIZE_MEASURES_SQL),
    (sensors.readings_ingest_job, S.READINGS_INGEST_SQL),
    (sensors.quarantine_bad_readings, S.QUARANTINE_SQL),
    (sensors.union_stations, S.UNION_STATIONS_SQL),
    (sensors.iqr_fences, S.IQR_FENCES_SQL),
    (sensors.mask_outliers, S.MASK_OUTLIERS_SQL),
    (sensors.masked_value_counts, S.MASKED_VALUE_COUNTS_SQL),
    (sensors.pollution_index, S.POLLUTION_INDEX_SQL),
    (sensors.complete_cases, S.COMPLETE_CASES_SQL),
    (sensors.hourly_profile, S.HOURLY_PROFILE_SQL),
    (sensors.station_peak_hour, S.STATION_PEAK_HOUR_SQL),
    (sensors.profile_wide, S.PROFILE_WIDE_SQL),
    (sensors.dedup_rows, S.DEDUP_ROWS_SQL),
    (sensors.reading_quality_report, S.READING_QUALITY_REPORT_SQL),
    (sensors.station_coverage, S.STATION_COVERAGE_SQL),
    (forecasting.lag_feature, S.LAG_FEATURE_SQL),
    (forecasting.forecast_features, S.FORECAST_FEATURES_SQL),
    (forecasting.train_test_split, S.TRAIN_TEST_SPLIT_SQL),
    (sensors.station_monthly_profile, S.STATION_MONTHLY_PROFILE_SQL),
    (sensors.file_header_check, S.FILE_HEADER_CHECK_SQL),
    (sensors.limit_exceedances, S.LIMIT_EXCEEDANCES_SQL),
    (incremental.readings_incremental_load, S.READINGS_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), sql, data_dir)
