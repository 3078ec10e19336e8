-- uses: latest_weather
SELECT * FROM latest_weather
