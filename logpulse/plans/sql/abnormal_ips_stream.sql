-- uses: offences
SELECT * FROM offences
