-- What the territory CSV files hold.
SELECT rel_id, territory, row_no, last_name, address1, address2, '''' || zip AS zip,
       '''' || npi AS npi, '''' || strftime(data_week, '%Y%m%d') AS data_week, focus_trx
FROM ${territory_report}
