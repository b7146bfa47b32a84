-- Reference result of archive_bootstrap, in DuckDB SQL over the tables as views.
WITH archive AS (
    SELECT serial_number, period_end_time, to_microseconds(period_duration) AS period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM readings_archive
)
SELECT * FROM archive
