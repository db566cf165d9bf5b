-- same as: pass_commentary
