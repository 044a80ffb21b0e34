-- uses: arrivals
SELECT * FROM arrivals WHERE "timestamp" <= epoch(landed_at) AND "timestamp" > epoch(landed_at) - 86400
