-- uses: rank_stored_skills
SELECT rank, skill, mentions
FROM rank_stored_skills
WHERE rank <= 10
