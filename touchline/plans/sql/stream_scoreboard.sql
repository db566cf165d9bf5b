-- same as: scoreboard
