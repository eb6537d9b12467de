-- uses: skill_mentions
SELECT skill, count(*) / 60 AS share_on_top, min(rank) AS best_rank, max(rank) AS worst_rank
FROM (
    SELECT skill, row_number() OVER (PARTITION BY trial ORDER BY count(*) DESC, skill)::INT AS rank
    FROM (SELECT employer, skill, unnest(range(60)) AS trial FROM skill_mentions WHERE telecom = 1)
    WHERE (('0x' || left(md5(employer), 15))::BIGINT >> trial) % 2 = 1
    GROUP BY trial, skill
    QUALIFY rank <= 10
)
GROUP BY skill
