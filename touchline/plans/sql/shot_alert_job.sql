-- same as: shot_alerts
