-- same as: insight_feed
