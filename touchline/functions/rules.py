"""Constants of the match rules, gathered in one settings object.

The values are the fixed constants of the match rules; each is a parameter of
the operator that uses it, defaulting to this object.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Team id that scores as side A; every other id, or none, is side B.
    home_id: str = "FIFATMA"
    # Team name that attacks the high end of the pitch in period 1.
    home_name: str = "Team A"
    # Fixed score board labels.
    team_a_label: str = "Team A"
    team_b_label: str = "Team B"
    # Attacking-third bounds on x (inclusive); x runs from 0 to 1.
    zone_low: float = 0.33
    zone_high: float = 0.67
    # Pressure rule: window length in milliseconds (inclusive) and the
    # number of consecutive in-zone actions that makes an alert.
    window_ms: int = 10000
    threshold: int = 10
    # Pause between records of a paced replay of the log, in milliseconds.
    replay_step_ms: int = 23
    # Stand-ins for missing values.  A keyless record is 'Game_Unknown' for
    # the score and pressure readers but 'Unknown_Game' for the shot and card
    # feeds; a missing team or player is 'Unknown'.
    unknown_match: str = "Game_Unknown"
    unknown_alert_match: str = "Unknown_Game"
    unknown_name: str = "Unknown"
    # Insight text of a pressure alert.
    pressure_insight: str = "Pressão ofensiva alta"


DEFAULT = Rules()

# Event type names the rules test for.
PASS, SHOT, CARRY, CARD = "PASS", "SHOT", "CARRY", "CARD"
GOAL = "GOAL"
BALL_ACTION_TYPES = (PASS, SHOT, CARRY)

# Output line formats of the feeds.  %s slots are filled in order; the clock
# slot receives '[MM:SS]' including its brackets.
SHOT_LINE = "[ALERTA | %s | Tempo: %s] Finalização do time '%s'!"
CARD_LINE = "[AVISO | %s | Tempo: %s] Cartão aplicado para '%s'!"
PASS_LINE = "%s Jogador %s tocou a bola para %s"
INSIGHT_LINE = "[INSIGHT | %s | Tempo: %s] %s detectada da equipe: %s!"
GOAL_LINE = "GOOOOOOOOOOOOOOOOL! [%s | Tempo: %s] -- PLACAR: Team A %d x %d Team B"
