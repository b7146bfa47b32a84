-- Reference result of replica_partition_diff, in DuckDB SQL over the tables as views.
WITH archive AS (
    SELECT serial_number, period_end_time, to_microseconds(period_duration) AS period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM readings_archive
),
replica AS (
    SELECT serial_number, period_end_time, to_microseconds(period_duration) AS period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM replica_readings
),
months AS (
    SELECT year, month FROM archive UNION SELECT year, month FROM replica
),
counts AS (
    SELECT m.year, m.month,
           (SELECT count(*) FROM archive a WHERE a.year = m.year AND a.month = m.month) AS archive_rows,
           (SELECT count(*) FROM replica r WHERE r.year = m.year AND r.month = m.month) AS replica_rows
    FROM months m
),
diff AS (
    SELECT year, month, count(*) AS n FROM (
        (SELECT serial_number, period_end_time, period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM archive EXCEPT ALL SELECT serial_number, period_end_time, period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM replica)
        UNION ALL
        (SELECT serial_number, period_end_time, period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM replica EXCEPT ALL SELECT serial_number, period_end_time, period_duration, joules_produced, ac_voltage_mV, ac_current_mA, dc_voltage_mV, dc_current_mA, ac_frequency_mHz, inverter_temperature_Celsius, power_conversion_error_seconds, power_conversion_max_error_cycles, flags, watt_hours_today, year, month FROM archive)
    ) GROUP BY year, month
)
SELECT c.year, c.month, c.archive_rows, c.replica_rows,
       CASE WHEN c.replica_rows = 0 THEN 'missing' WHEN c.archive_rows = 0 THEN 'extra'
            WHEN d.n IS NULL THEN 'same' ELSE 'differs' END AS status
FROM counts c LEFT JOIN diff d USING (year, month)
