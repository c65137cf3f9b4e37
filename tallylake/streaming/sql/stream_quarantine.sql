-- What the stream must end with: the quarantine of all sheets.
-- uses: survey_quarantine
SELECT * FROM survey_quarantine
