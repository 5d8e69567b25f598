"""Given names by gender and script; the surrogate of a name comes from the same group.

No name stands in two groups, so that no two names get one surrogate.
"""

GIVEN_NAMES = {
    "female latin": """
        Aaliyah Abigail Ada Adela Adele Adriana Agata Agatha Agnes Agnieszka Aicha Aisha Alba Alejandra Aleksandra
        Alessandra Alessia Alexandra Alexia Alice Alicia Alina Alison Allison Alma Amalia Amanda Amber Amelia Amelie
        Amélie Amina Amira Amy Ana Anastasia Andrée Angela Angelica Angelika Angelina Angélique Anika Anita Anja Anke
        Ann Anna Annabelle Anne Anneliese Annette Annika Antje Antoinette Antonia Anya Aoife April Ariana Arlene Astrid
        Aurora Aurélie Ava Ayşe Barbara Beatrice Beatriz Bella Bernadette Bernice Bertha Beth Betty Beverly Bianca
        Birgit Blanca Bonnie Brenda Brianna Bridget Brigitte Britta Brooke Camila Camilla Candice Carina Carla Carmen
        Carol Carole Carolina Caroline Carolyn Cassandra Catalina Catherine Cathy Cecilia Celia Chantal Charlotte
        Chelsea Cheryl Chiara Chloe Chloé Christa Christina Christine Cindy Claire Clara Claudia Colette Concepción
        Connie Consuelo Constance Corinna Corinne Cristina Crystal Cynthia Cécile Céline Daisy Daniela Danielle Daphne
        Deborah Debra Deepika Delphine Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elaine
        Eleanor Elena Eleonora Elif Elisa Elisabeth Elise Eliza Elizabeth Elke Ella Ellen Eloise Elsa Elvira Emilia
        Emilie Emily Emine Emma Erica Erika Erin Esmeralda Esperanza Estelle Esther Eugenia Eva Eve Evelyn Ewa Fatima
        Fatma Federica Felicia Felicity Fernanda Fiona Flora Florence Frances Francesca Franziska Françoise Freya
        Frieda Gabriela Gabriella Gabrielle Gemma Geneviève Georgia Gerda Gertrud Gertrude Gina Giorgia Gisela Giulia
        Gladys Gloria Grace Greta Gretchen Guadalupe Gudrun Hanna Hannah Harriet Hatice Hazel Heather Heidi Heike Helen
        Helena Helene Helga Henrietta Hilary Hilda Hildegard Hélène Ilona Ilse Imogen Ines Inés Inga Inge Ingeborg
        Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle Isla Ivana Jacqueline Jade Jana Jane Janet Janice Janine
        Jasmin Jasmine Jeanette Jeanne Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Johanna Josefina
        Josephine Joséphine Joy Joyce Juana Judith Judy Julia Juliana Julie Juliette June Justine Jutta Karen Karin
        Karina Karla Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen Kathrin Kathryn Kathy Katie Katja
        Katrin Kavita Kayla Keiko Kelly Khadija Kirsten Kristen Kristin Kristina Lara Larissa Latifa Laura Lauren Laurence
        Layla Lea Leah Leila Lena Leonie Leonor Leslie Leticia Lidia Lila Lilian Lillian Lily Lina Linda Lisa Liv Livia
        Liz Lola Lorena Loretta Lori Lorraine Louisa Louise Lucia Lucie Lucinda Lucy Lucía Ludmila Luisa Luise Luna
        Lydia Lynn Léa Mabel Madeleine Madison Magdalena Maggie Magali Malgorzata Mandy Manuela Marcela Margaret Margarete
        Margarita Margaux Margot Marguerite Maria Mariam Mariana Marianne Marie Mariko Marilyn Marina Marion Marisa
        Marisol Marjorie Marlene Marta Martha Martina Martine Mary Maryam Mathilde Matilda Maureen María Megan Meghan
        Melanie Melissa Mercedes Mia Michaela Michelle Michiko Mila Mildred Millie Minna Miranda Miriam Mireille Molly
        Monica Monika Monique Montserrat Muriel Myriam Mónica Nadia Nadine Nadja Nancy Naomi Natalia Natalie Natasha
        Nathalie Neha Nicole Nina Noemi Nora Norma Nour Odette Odile Olena Olga Olivia Ophelia Oksana Pamela Paola
        Patricia Paula Paulina Pauline Penelope Petra Phoebe Phyllis Pilar Polly Priscilla Priya Rachel Raquel Rebecca
        Regina Renata Renate Renée Rhonda Rita Roberta Rocío Rosa Rosalie Rosario Rose Rosemary Roxanne Ruby Ruth Sabina
        Sabine Sabrina Sadie Sally Salma Samantha Sandra Sara Sarah Saskia Scarlett Selena Selma Serena Shannon Sharon
        Sheila Shirley Shreya Sibylle Sigrid Silke Silvia Simone Siobhan Sofia Sofie Sofía Solange Sonia Sonja Sophia
        Sophie Stacy Stefanie Stella Stephanie Stéphanie Sue Sunita Susan Susana Susanna Susanne Suzanne Svetlana Sylvia
        Sylvie Tabea Tamara Tammy Tania Tanja Tara Tatiana Teresa Tessa Thea Theresa Thérèse Tiffany Tina Tracy Ulrike
        Ursula Uta Valentina Valeria Valerie Valérie Vanessa Vera Verena Veronica Veronika Verónica Victoria Viktoria
        Violet Violeta Virginia Virginie Viviana Vivian Wanda Wendy Wilhelmina Wiebke Xenia Ximena Yasmin Yolanda
        Yoko Yuki Yuliya Yvette Yvonne Zainab Zara Zeynep Zoe Zoé Zuzana Élise Élodie Émilie Éva""",
    "male latin": """
        Aaron Abdul Abdullah Abraham Adam Adolfo Adrian Adrien Agustín Ahmad Ahmed Ahmet Alan Albert Alberto Aldo
        Alejandro Aleksander Aleksandr Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred Alfredo Ali Alistair
        Alain Allan Allen Álvaro Amir Amit Anatoly Anders Andreas Andrei Andrew Andrés Andrzej André Andy Angelo Angus
        Anthony Antoine Anton Antonio António Archibald Ari Armand Armando Arne Arnold Arthur Arturo Arun Ashok Augustin
        Aurélien Axel Baptiste Barry Bartosz Bastian Ben Benedikt Benjamin Benoît Bernard Bernd Bernhard Bilal Bill
        Björn Bob Boris Brad Bradley Brandon Brendan Brett Brian Bruce Bruno Bryan Burak Byron Caleb Calvin Carl Carlo
        Carlos Carsten Cedric Cesar Chad Charles Charlie Chris Christian Christoph Christophe Christopher Claude Claus
        Clemens Clément Clifford Clive Cody Colin Connor Conrad Craig Cristian Cristiano Curtis Cyril Cédric César Dale
        Damian Damien Dan Daniel Daniele Danny Dario Darren David Davide Dean Deepak Denis Dennis Derek Detlef Didier
        Diego Dieter Dietmar Dietrich Dimitri Dirk Dmitri Dmitry Domingo Dominik Donald Douglas Duncan Dylan Eberhard
        Eddie Edgar Eduardo Edmund Eduard Edward Edwin Egon Elias Elijah Elliot Emanuel Emil Emilio Emir Emmanuel Emre
        Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne Eugene Eugenio Evan Fabian
        Fabien Fabio Fabrice Farid Federico Felipe Felix Ferdinand Fernando Filip Finn Florian Francesco Francisco Franck
        François Frank Franklin Franz Fred Frederick Friedrich Fritz Frédéric Félix Gabriel Gareth Garry Gary Gaston
        Geoffrey Georg George Georges Gerald Gerard Gerardo Gerd Gerhard Gert Giacomo Gilbert Gilles Giorgio Giovanni
        Giuseppe Glenn Gonzalo Gordon Graham Grant Greg Gregor Gregory Grzegorz Grégory Guido Guillaume Guillermo Gunnar
        Gunther Gustav Gustavo Guy Gérard Günter Günther Hamza Hans Harald Harold Harry Hartmut Hasan Hassan Hector
        Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Hiroshi Holger Horst
        Howard Hubert Hugh Hugo Hussein Héctor Ian Ibrahim Ignacio Igor Isaac Isaiah Ismael Ivan Ivo Iván Jack Jackson
        Jacob Jacques Jaime Jakob Jakub James Jamal Jan Jared Jason Javier Jay Jean Jeff Jeffrey Jens Jeremy Jerome Jerry
        Jesús Jim Jimmy Joachim Joao Jochen Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge Joseph
        Josef Joshua José Jose João Juan Jules Julian Julien Julio Justin Jérémy Jérôme Jörg Jürgen Kai Karim Karl
        Karsten Keith Ken Kenji Kenneth Kevin Khalid Klaus Konrad Konstantin Krzysztof Kurt Kyle Lars Laurent Lawrence
        Leandro Leo Leon Leonard Leonardo Leonid Leopold Levi Lewis Liam Lionel Lorenzo Lothar Louis Luc Luca Lucas
        Ludovic Ludwig Luigi Luis Lukas Luke Léon Maciej Mahmoud Malcolm Malik Manfred Manuel Marc Marcel Marcelo Marco
        Marcos Marcus Marek Mariano Mario Mark Markus Marlon Martin Martín Marvin Massimo Mateo Mathias Mathieu Mathis
        Matt Matteo Matthew Matthias Maurice Mauricio Max Maxim Maxime Maximilian Mehmet Melvin Michael Michal Michel
        Miguel Mikhail Miles Milan Mitchell Mohamed Mohammad Mohammed Moritz Moses Muhammad Murat Mustafa Nathan
        Nathaniel Neil Nelson Niall Nicholas Nick Nico Nicolas Nicolás Niels Nigel Nikhil Nikita Niklas Nikolai Nils Noah
        Noel Norbert Norman Olaf Ole Oleg Oliver Olivier Omar Oscar Oskar Osman Otto Owen Pablo Paolo Pascal Patrice
        Patrick Patrik Paul Paulo Pavel Pedro Peter Philip Philipp Philippe Phillip Pierre Piotr Péter Rafael Rainer
        Rajesh Ralf Ralph Ramón Raphael Raphaël Rashid Raul Ravi Ray Raymond Raúl Reinhard Reinhold Ricardo Richard Rick
        Roberto Robert Rodrigo Roger Rohan Roland Rolf Roman Ronald Ross Roy Rubén Rudolf Rupert Russell Ryan Régis Rémi
        René Salvador Salvatore Sam Samir Samuel Sandeep Sanjay Santiago Scott Sean Sebastian Sebastián Serge Sergei
        Sergey Sergio Seth Shane Shaun Siegfried Simon Solomon Spencer Stanley Stefan Stefano Stephan Stephen Steve
        Steven Stuart Stéphane Sunil Suresh Sven Sébastien Takashi Tariq Ted Terence Terry Theo Theodor Theodore Thierry
        Thomas Thorsten Tim Timo Timothy Tobias Todd Tom Tomasz Tomás Tommy Tony Torsten Travis Trevor Tristan Tyler Udo
        Ulrich Umberto Uwe Valentin Vicente Victor Vijay Vikram Viktor Vincent Vincenzo Vladimir Volker Walter
        Warren Wayne Werner Wilhelm Will William Wojciech Wolfgang Xavier Yann Yannick Yosef Youssef Yuri Yusuf Yves
        Zachary Édouard Émile Éric Ömer""",
    "any latin": """
        Akira Alexis Amal Andrea Ariel Ashley Aubrey Avery Bailey Blake Cameron Camille Casey Chen Chidi Courtney Dana
        Dominique Drew Eden Emerson Feng Finley Francis Hao Harper Hayden Hikaru Hui Jamie Jesse Jian Jing Jordan
        Jun Kerry Kim Kiran Li Logan Lou Makoto Mei Ming Morgan Noor Parker Pat Peyton Ping Quinn Reese Riley Robin
        Rowan Sasha Shawn Sidney Skyler Stevie Sydney Taylor Tian Toni Wei Xiao Xin Yan Yi Ying Yu Yue Zhen""",
    "female cyrillic": """
        Алина Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана
        Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Кристина Ксения Лариса Лидия Любовь
        Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья
        Тамара Татьяна Ульяна Юлия Яна""",
    "male cyrillic": """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор
        Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений
        Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман
        Руслан Святослав Семён Сергей Станислав Степан Тимофей Тимур Фёдор Юрий Ярослав""",
}
