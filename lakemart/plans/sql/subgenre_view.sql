SELECT film, genre, decade, rating, popularity, artist, sex, age_at_death FROM subgenre_view
