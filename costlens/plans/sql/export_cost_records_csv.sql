-- export cost records csv
SELECT count(*)::BIGINT AS records_written FROM cost_usage
