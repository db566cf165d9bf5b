-- uses: decoded_insight_log
SELECT "offset", match_id, team, insight, match_clock,
       printf('[INSIGHT | %s | Tempo: %s] %s detectada da equipe: %s!', coalesce(match_id, 'null'),
              coalesce(match_clock, 'null'), coalesce(insight, 'null'), coalesce(team, 'null')) AS message
FROM insights
