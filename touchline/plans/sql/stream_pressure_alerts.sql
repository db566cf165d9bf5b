-- same as: pressure_alerts_ingest_clock
