WITH $rentals
SELECT line_no, file_name, f[1]::BIGINT AS instant, f[2]::DATE AS dteday,
    f[3]::BIGINT AS season, f[4]::BIGINT AS yr, f[5]::BIGINT AS mnth, f[6]::BIGINT AS hr,
    f[7]::BIGINT AS holiday, f[8]::BIGINT AS weekday, f[9]::BIGINT AS workingday,
    f[10]::BIGINT AS weathersit,
    f[11]::DOUBLE AS temp, f[12]::DOUBLE AS atemp, f[13]::DOUBLE AS hum, f[14]::DOUBLE AS windspeed,
    f[15]::BIGINT AS casual, f[16]::BIGINT AS registered, f[17]::BIGINT AS cnt,
    casual::HUGEINT + registered = cnt AS total_matches
FROM rentals
