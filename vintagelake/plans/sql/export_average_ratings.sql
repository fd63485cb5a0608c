select avg_rating, wineid from rating_averages
