-- same as: card_alerts
