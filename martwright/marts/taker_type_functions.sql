-- Type attributes by rule: J types turn their judging function outward, and extraverts lead with the outward one.
WITH derived AS (
    SELECT submission_id, personality_type,
        nullif(regexp_extract(personality_type, '^[EI][NS][FT][JP]$'), '') AS letters,
        letters[3] || if(letters[4] = 'J', 'e', 'i') AS judging,
        letters[2] || if(letters[4] = 'P', 'e', 'i') AS perceiving,
        if(judging[2] = lower(letters[1]), judging, perceiving) AS dominant,
        if(dominant = judging, perceiving, judging) AS auxiliary,
        MAP {
            'Ni': 'Seer', 'Ne': 'Explorer', 'Si': 'Stalwart', 'Se': 'Tactician',
            'Ti': 'Sage', 'Te': 'Commander', 'Fi': 'Lover', 'Fe': 'Caregiver'
        } AS archetype
    FROM stg_submissions
)
SELECT submission_id, personality_type, dominant AS dominant_function, auxiliary AS auxiliary_function,
    archetype[dominant] AS dominant_name, archetype[auxiliary] AS auxiliary_name,
    dominant_name || '-' || auxiliary_name AS type_pair,
    letters[2] || if(letters[2] = 'S', letters[4], letters[3]) AS temperament,
    judging AS judging_function, perceiving AS perceiving_function,
    archetype[judging] AS judging_name, archetype[perceiving] AS perceiving_name
FROM derived
