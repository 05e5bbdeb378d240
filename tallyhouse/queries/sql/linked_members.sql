-- Each member of "uses" with the least member that it reaches through shared links.
WITH RECURSIVE reached AS (
    SELECT member, member AS other FROM uses
    UNION
    SELECT reached.member, onward.member
    FROM reached JOIN uses own ON own.member = reached.other JOIN uses onward ON onward.link = own.link
)
SELECT member, min(other) AS least_member FROM reached GROUP BY member
