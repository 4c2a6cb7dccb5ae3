-- Each encounter as first loaded, with its date and whether a required column is null.
SELECT *,
    CAST(epoch_ms(encounterdate) AS DATE) AS encounter_date,
    patientid IS NULL OR encounterdate IS NULL OR encountertype IS NULL
        OR providerid IS NULL OR departmentid IS NULL OR procedurecode IS NULL AS quarantined
FROM encounters
QUALIFY row_number() OVER (PARTITION BY datasource, encounterid ORDER BY load_date) = 1
