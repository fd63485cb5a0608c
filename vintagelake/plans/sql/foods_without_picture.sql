select e.food, count(distinct e.wineid) as wines, count(*) as pairings
from elements e where e.food is not null and e.food not in (select snacks from picture_feed)
group by e.food
