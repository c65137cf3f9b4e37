-- What the stream must end with: the respondents of all sheets, each with its deciding record.
-- uses: silver_respondents
SELECT s.vintage, s.response_id, record_id, working, s.arrangement, s.country, size_band, dev_role,
       years_coding, s.pay, satisfaction
FROM silver_respondents s
JOIN judged_sheets j ON j.vintage = s.vintage AND j.id = s.response_id AND reason IS NULL
