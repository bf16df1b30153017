-- uses: accepted_restaurants
SELECT * FROM accepted_restaurants
UNION ALL
SELECT * FROM dim_restaurant ANTI JOIN accepted_restaurants USING (restaurant_id)
