-- uses: visible_facts
SELECT * EXCLUDE (viewer) FROM visible_facts WHERE viewer = 'viewer_01'
