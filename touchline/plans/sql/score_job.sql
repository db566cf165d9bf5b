-- same as: running_score
