-- Reference result of audit_archive, in DuckDB SQL over the tables as views.
SELECT serial_number, period_end_time, year, month, problems FROM (
    SELECT *, list_sort(list_filter([
        CASE WHEN count(*) OVER (PARTITION BY serial_number, period_end_time) > 1 THEN 'duplicate_key' END,
        CASE WHEN year IS DISTINCT FROM year(period_end_time AT TIME ZONE 'UTC') OR month IS DISTINCT FROM month(period_end_time AT TIME ZONE 'UTC') THEN 'partition' END,
        CASE WHEN serial_number IS NULL THEN 'serial_number' END,
        CASE WHEN period_end_time IS NULL THEN 'period_end_time' END,
        CASE WHEN period_duration IS NULL THEN 'period_duration' END,
        CASE WHEN joules_produced IS NULL OR joules_produced NOT BETWEEN 0 AND 4294967295 THEN 'joules_produced' END,
        CASE WHEN ac_voltage_mV IS NULL OR ac_voltage_mV NOT BETWEEN 0 AND 4294967295 THEN 'ac_voltage_mV' END,
        CASE WHEN ac_current_mA IS NULL OR ac_current_mA NOT BETWEEN 0 AND 4294967295 THEN 'ac_current_mA' END,
        CASE WHEN dc_voltage_mV IS NULL OR dc_voltage_mV NOT BETWEEN 0 AND 4294967295 THEN 'dc_voltage_mV' END,
        CASE WHEN dc_current_mA IS NULL OR dc_current_mA NOT BETWEEN 0 AND 4294967295 THEN 'dc_current_mA' END,
        CASE WHEN ac_frequency_mHz IS NULL OR ac_frequency_mHz NOT BETWEEN 0 AND 4294967295 THEN 'ac_frequency_mHz' END,
        CASE WHEN inverter_temperature_Celsius IS NULL THEN 'inverter_temperature_Celsius' END,
        CASE WHEN power_conversion_error_seconds IS NULL THEN 'power_conversion_error_seconds' END,
        CASE WHEN power_conversion_max_error_cycles IS NULL THEN 'power_conversion_max_error_cycles' END,
        CASE WHEN flags IS NULL OR flags NOT BETWEEN 0 AND 18446744073709551615 THEN 'flags' END,
        CASE WHEN watt_hours_today IS NULL OR watt_hours_today NOT BETWEEN 0 AND 65535 THEN 'watt_hours_today' END,
        CASE WHEN year IS NULL THEN 'year' END,
        CASE WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month' END
    ], lambda x: x IS NOT NULL)) AS problems
    FROM readings_archive
) WHERE len(problems) > 0
